"""Extract the shipping lane network from cleaned tracks.

*Gates* are grid lines: parallels and meridians a few miles apart. A voyage crosses each gate once,
so crossing counts measure traffic without bias from vessel speed or reporting rate.

1. A density peak of gate crossings with similar position and course forms a lane *section*,
   which gives the lane's centre and width at that gate.
2. Sections are linked if the same voyages pass through them consecutively.
3. Chains of sections that are each other's busiest link are *lanes*. Lanes are directed, so a
   two-way route is two lanes.
4. Locations where lanes cross, merge or split are *junctions*.

Crossings are only aggregated, joined and windowed per time slice. The sections and all downstream
data scale with the sea area rather than the number of pings.
"""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    atan2,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    create_map,
    degrees,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hypot,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    median,
    pmod,
    radians,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from searoom.functions.clock import SECONDS_PER_DAY, seconds_between
from searoom.functions.geo import (
    NM_PER_DEGREE,
    distance_nm,
    east_nm,
    fix,
    north_nm,
    point,
    interpolate_point,
    speed_knots,
    velocity_components,
    wrap_degrees,
)
from searoom.functions.geojson import path_feature
from searoom.operators.graphs import EDGE_COLUMNS, connected_components
from searoom.operators.receptions import POSITION
from searoom.operators.spatial import (
    CUBE_KEY,
    find_pairs_within_radius,
    with_cube,
    with_cubes_around,
)
from searoom.operators.timeline import with_recent_previous
from searoom.settings import SIGNAL_GAP_SECONDS
from searoom.sources.scratch import scratch_scope, materialize

# Gate spacing in degrees per axis: 2.4 NM in latitude, and similar in longitude at mid-latitudes.
GATE_DEGREES = {"latitude": 0.04, "longitude": 0.06}
GATE = ["axis", "gate"]
BIN_KEYS = [*GATE, "course_bin", "place_bin"]

# Crossings are binned by position along the gate and by course.
PLACE_BIN_NM = 0.25
COURSE_BINS = 36

# Minimum cosine of the angle between the course and the gate's normal. Shallower crossings are
# ignored because the other axis captures them better. Sections use a higher threshold so that
# each lane segment belongs to one axis.
CROSSING_SQUARENESS = 0.5
SECTION_SQUARENESS = {"latitude": 0.64, "longitude": 0.76}


@dataclass(frozen=True)
class LaneRules:
    """Thresholds for detecting lanes and junctions."""

    min_knots: float = 3.0
    # Minimum transits per section, and minimum days between its first and last transit.
    min_transits: int = 3
    min_days: float = 1.0
    # Minimum traffic relative to the typical section within roughly ``nearby_nm``. Sections below
    # it are dropped as the fringe of a lane. More distant traffic is ignored.
    min_traffic_share: float = 0.15
    nearby_nm: int = 10
    # Maximum section width, and minimum ratio of traffic density inside it to that on either side.
    max_width_nm: float = 2.25
    min_contrast: float = 2.0
    # Maximum distance and course change between consecutive sections of a lane.
    max_link_nm: float = 18.0
    max_turn_degrees: float = 60.0
    min_sections: int = 4
    min_length_nm: float = 5.0
    # Maximum distance and minimum angle between two sections for their lanes to intersect.
    junction_nm: float = 2.0
    min_crossing_degrees: float = 15.0


def _gate_steps(tracks: DataFrame, min_knots: float) -> DataFrame:
    """Return one row per moving track segment and axis, with ``start`` and ``end`` in gate units.

    Meridians converge towards the poles, so only every ``stride``-th one is used as a gate there.
    """
    previous = col("previous")
    displacement = {
        "latitude": north_nm(previous, fix()),
        "longitude": east_nm(previous, fix()),
    }
    stride_exponent = floor(-log2(cos(radians(previous.latitude))))
    strides = {"latitude": lit(1.0), "longitude": F.pow(2, stride_exponent)}

    def project_segment(axis: str) -> Column:
        spacing = strides[axis] * GATE_DEGREES[axis]
        fields = {
            "axis": lit(axis),
            "stride": strides[axis],
            "start": previous[axis] / spacing,
            "end": (previous[axis] + wrap_degrees(col(axis) - previous[axis]))
            / spacing,
            "squareness": try_divide(
                F.abs(displacement[axis]), hypot(*displacement.values())
            ),
        }
        return struct(*[expr.alias(name) for name, expr in fields.items()])

    course = degrees(atan2(displacement["longitude"], displacement["latitude"])).alias(
        "course"
    )
    return (
        with_recent_previous(tracks, ["mmsi"], fix(), SIGNAL_GAP_SECONDS)
        .where(speed_knots(previous, fix()) >= min_knots)
        .select("*", course, inline(array(*map(project_segment, GATE_DEGREES))))
    )


def gate_crossings(tracks: DataFrame, rules: LaneRules = LaneRules()) -> DataFrame:
    """Return the time, position and course of each gate crossing by a moving vessel.

    Each gate is a full circle divided into ``n_bins`` position bins.
    """
    previous, start, end, gate = map(col, ("previous", "start", "end", "gate"))
    first_gate = floor(least(start, end)) + 1
    last_gate = floor(greatest(start, end))
    fraction = (gate - start) / (end - start)
    start_us = unix_micros(previous.timestamp)
    end_us = unix_micros("timestamp")
    interpolated = {
        "place": interpolate_point(previous, fix(), fraction),
        "timestamp": timestamp_micros(start_us + floor((end_us - start_us) * fraction)),
    }

    is_meridian = col("axis") == "longitude"
    n_bins = col("n_bins")
    radius_ratio = when(is_meridian, 1).otherwise(
        cos(radians(gate * GATE_DEGREES["latitude"]))
    )
    degrees_along = when(is_meridian, col("place.latitude")).otherwise(
        col("place.longitude")
    )
    bin_cols = [
        pmod(gate * col("stride"), 360 / GATE_DEGREES["longitude"]).alias("gate"),
        pmod(floor(degrees_along / 360 * n_bins), n_bins).alias("place_bin"),
        pmod(floor(col("course") / 360 * COURSE_BINS), COURSE_BINS).alias("course_bin"),
    ]
    return (
        _gate_steps(tracks, rules.min_knots)
        .where((first_gate <= last_gate) & (col("squareness") >= CROSSING_SQUARENESS))
        .withColumn("gate", explode(sequence(first_gate, last_gate)))
        .withColumns(
            {
                **interpolated,
                "n_bins": ceil(radius_ratio * (360 * NM_PER_DEGREE / PLACE_BIN_NM)),
            }
        )
        .select(
            "mmsi",
            "timestamp",
            "place.*",
            "course",
            "squareness",
            "axis",
            n_bins,
            *bin_cols,
        )
    )


def _explode_course_bins(df: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every course bin within ``radius``, with the bin offset as ``turn``."""
    exploded = df.withColumn("turn", explode(sequence(lit(-radius), lit(radius))))
    return exploded.withColumn(
        "course_bin", pmod(col("course_bin") + col("turn"), COURSE_BINS)
    )


def _section_bins(crossings: DataFrame, rules: LaneRules) -> DataFrame:
    """Return the bins of each ``section``, with their ``offset`` from its density peak."""
    place_bin = col("place_bin")
    n_bins = col("n_bins")
    radius = int(rules.max_width_nm / PLACE_BIN_NM / 2)
    gate_window = Window.partitionBy(*GATE, "course_bin").orderBy(place_bin)

    def rolling_count(half_width: int) -> Column:
        return F.sum("count").over(gate_window.rangeBetween(-half_width, half_width))

    # Gates are circular, so pad each end with counts from the other to let windows wrap around.
    padding = 5 * radius + 1
    bin_counts = (
        _explode_course_bins(crossings, 1)
        .groupBy(*BIN_KEYS, n_bins)
        .count()
        .withColumn("section", xxhash64(*BIN_KEYS))
        .withColumn(
            "place_bin",
            explode(array(place_bin - n_bins, place_bin, place_bin + n_bins)),
        )
        .where(place_bin.between(-padding, n_bins + padding))
    )
    core_count = rolling_count(radius)
    strength = struct(
        core_count + rolling_count(radius // 2) + rolling_count(0), "section"
    )
    peaks = (
        bin_counts.withColumns(
            {
                "core": core_count,
                "wide": rolling_count(3 * radius + 1),
                "strength": strength,
            }
        )
        .where(col("core") >= rules.min_transits)
        .where(col("core") >= (col("wide") - col("core")) / 2 * rules.min_contrast)
    )
    # Non-maximum suppression: where peaks have overlapping bins, keep only the strongest.
    strongest_peaks = (
        _explode_course_bins(peaks, 2)
        .withColumn(
            "rival",
            F.max("strength").over(gate_window.rangeBetween(-2 * radius, 2 * radius)),
        )
        .where((col("turn") == 0) & place_bin.between(0, n_bins - 1))
        .where(col("strength") == col("rival"))
    )
    return (
        _explode_course_bins(strongest_peaks, 1)
        .withColumn("offset", explode(sequence(lit(-radius), lit(radius))))
        .withColumn("place_bin", pmod(place_bin + col("offset"), n_bins))
        .select(*BIN_KEYS, "section", "offset")
    )


def _mean_angle(degrees_col: str) -> Column:
    return degrees(atan2(*map(avg, velocity_components(lit(1.0), col(degrees_col)))))


def _mean_position() -> list[Column]:
    return [
        avg("latitude").alias("latitude"),
        _mean_angle("longitude").alias("longitude"),
    ]


def _aggregate_sections(transits: DataFrame, rules: LaneRules) -> DataFrame:
    """Compute each section's centre, course, traffic and width covering about 95% of transits."""
    min_squareness = create_map(
        *[lit(item) for pair in SECTION_SQUARENESS.items() for item in pair]
    )
    spans_min_days = seconds_between(F.min("timestamp"), F.max("timestamp")) >= (
        rules.min_days * SECONDS_PER_DAY
    )
    # Add the variance of a uniform distribution (1/12) to account for the bin width.
    stddev_nm = sqrt(var_pop("offset") + 1 / 12) * PLACE_BIN_NM
    return (
        transits.groupBy("section", "axis")
        .agg(
            *_mean_position(),
            _mean_angle("course").alias("course"),
            (4 * stddev_nm * avg("squareness")).alias("width_nm"),
            count("*").alias("n_transits"),
            hll_sketch_agg("mmsi").alias("vessels"),
            (spans_min_days & (avg("squareness") >= min_squareness[col("axis")])).alias(
                "qualifies"
            ),
        )
        .where("qualifies")
        .drop("axis", "qualifies")
    )


def _drop_fringe_sections(sections: DataFrame, rules: LaneRules) -> DataFrame:
    """Drop sections with low traffic relative to the transit-weighted mean of nearby sections."""
    cube_size = max(rules.nearby_nm // 2, 1)
    traffic = col("n_transits")
    indexed = with_cube(sections, [cube_size])
    weighted_mean = (F.sum(F.pow(traffic, 2)) / F.sum(traffic)).alias("typical")
    baselines = (
        with_cubes_around(indexed, point(), rules.nearby_nm)
        .groupBy(CUBE_KEY)
        .agg(weighted_mean)
    )
    has_min_traffic = traffic >= col("typical") * rules.min_traffic_share
    return (
        indexed.join(baselines, CUBE_KEY)
        .where(has_min_traffic)
        .select(sections.columns)
    )


def _links(transits: DataFrame, sections: DataFrame, rules: LaneRules) -> DataFrame:
    """Return each section's busiest outgoing (``way_out``) and incoming (``way_in``) links."""

    def is_busiest(endpoint: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(endpoint).orderBy(desc("count"), *EDGE_COLUMNS)
            )
            == 1
        )

    previous = col("previous")
    current = struct("section", "course", *POSITION)
    section_transits = transits.select("mmsi", "timestamp", "section").join(
        sections, "section"
    )
    return (
        with_recent_previous(
            section_transits, ["mmsi"], current, 2 * SIGNAL_GAP_SECONDS
        )
        .where(previous.section != col("section"))
        .where(
            F.abs(wrap_degrees(previous.course - col("course")))
            <= rules.max_turn_degrees
        )
        .groupBy(previous.section.alias("source"), col("section").alias("target"))
        .agg(
            count("*").alias("count"),
            F.min(distance_nm(previous, point())).alias("length_nm"),
        )
        .where((col("count") > 1) & (col("length_nm") <= rules.max_link_nm))
        .withColumns({"way_out": is_busiest("source"), "way_in": is_busiest("target")})
        .where(col("way_out") | col("way_in"))
        .select(*EDGE_COLUMNS, "length_nm", "way_out", "way_in")
    )


def _order_lane_sections(lane: pd.DataFrame) -> pd.DataFrame:
    successors = dict(zip(lane["source"], lane["target"]))
    path = [min(successors.keys() - successors.values() or successors)]
    while path[-1] in successors and successors[path[-1]] != path[0]:
        path.append(successors[path[-1]])
    return pd.DataFrame({"lane_id": path[0], "section": path, "step": range(len(path))})


def _lane_sections(
    sections: DataFrame, links: DataFrame, rules: LaneRules
) -> DataFrame:
    """Return the sections of sufficiently long lanes, with ``lane_id`` and their ``step`` index."""
    mutual_links = links.where("way_out AND way_in")
    component_window = Window.partitionBy("component")
    is_long_enough = (count("*").over(component_window) + 1 >= rules.min_sections) & (
        F.sum("length_nm").over(component_window) >= rules.min_length_nm
    )
    return (
        mutual_links.join(
            connected_components(mutual_links).withColumnRenamed("node", "source"),
            "source",
        )
        .withColumn("is_long", is_long_enough)
        .where("is_long")
        .groupBy("component")
        .applyInPandas(_order_lane_sections, "lane_id bigint, section bigint, step int")
        .join(sections, "section")
    )


def _shared_sections(lane_sections: DataFrame, links: DataFrame) -> DataFrame:
    """Return other lanes' sections that a lane merges into or splits from, as its endpoints."""
    section_lookup = lane_sections.select(
        "section", *POSITION, col("lane_id").alias("host_id")
    )

    def follow_links(
        from_col: str, to_col: str, direction_col: str, step_offset: int
    ) -> DataFrame:
        linked = links.where(direction_col).join(
            lane_sections.withColumnRenamed("section", from_col), from_col
        )
        adjacent_step = (col("step") + step_offset).alias("step")
        return linked.select("lane_id", col(to_col).alias("section"), adjacent_step)

    return (
        follow_links("source", "target", "way_out", 1)
        .unionByName(follow_links("target", "source", "way_in", -1))
        .join(section_lookup, "section")
        .where(col("lane_id") != col("host_id"))
        .drop("host_id")
    )


def _find_junctions(
    lane_sections: DataFrame, shared_sections: DataFrame, rules: LaneRules
) -> DataFrame:
    """Find sections where lanes meet, and assign one ``junction_id`` per connected component."""
    a, b = col("a"), col("b")
    angle = F.abs(wrap_degrees(a.course - b.course))
    points = lane_sections.select("lane_id", "section", "course", *POSITION)
    edges = (
        find_pairs_within_radius(points, rules.junction_nm, owner="lane_id")
        .where(
            angle.between(rules.min_crossing_degrees, 180 - rules.min_crossing_degrees)
        )
        .select(a.section.alias("source"), b.section.alias("target"))
        .union(shared_sections.select("section", "section"))
    )
    components = connected_components(materialize(edges, "contacts"))
    junction_id = xxhash64("component").alias("junction_id")
    return components.select(col("node").alias("section"), junction_id)


def _summarise_elements(
    sections: DataFrame, kind: str, centre_line: Column, connects: str
) -> DataFrame:
    return sections.groupBy(
        lit(kind).alias("kind"), col(f"{kind}_id").alias("element_id")
    ).agg(
        centre_line.alias("centre_line"),
        median("width_nm").alias("width_nm"),
        F.max("n_transits").alias("n_transits"),
        hll_sketch_estimate(hll_union_agg("vessels")).alias("n_vessels"),
        sort_array(collect_set(connects)).alias("connects"),
    )


def build_lane_network(tracks: DataFrame, rules: LaneRules = LaneRules()) -> DataFrame:
    """Return one row per lane and per junction in the cleaned tracks, distinguished by ``kind``.

    ``centre_line`` follows the direction of traffic, and is a single point for a junction.
    ``width_nm`` is the median section width and ``n_transits`` the busiest section's transit count.
    ``connects`` holds the ``element_id`` values of a lane's junctions, or of a junction's lanes.
    """
    with scratch_scope() as materialize_output:
        crossings = materialize(gate_crossings(tracks, rules), "crossings")
        transits = materialize(
            crossings.join(_section_bins(crossings, rules), BIN_KEYS), "transits"
        )
        candidates = materialize(_aggregate_sections(transits, rules), "sections")
        sections = materialize(_drop_fringe_sections(candidates, rules), "sections")
        links = materialize_output(_links(transits, sections, rules), "links")
        lane_sections = materialize_output(
            _lane_sections(sections, links, rules), "lanes"
        )
    shared_sections = _shared_sections(lane_sections, links)
    network_sections = lane_sections.unionByName(
        shared_sections, allowMissingColumns=True
    ).join(_find_junctions(lane_sections, shared_sections, rules), "section", "left")

    steps = sort_array(collect_list(struct("step", point().alias("point"))))
    lanes = _summarise_elements(
        network_sections, "lane", steps.point, connects="junction_id"
    )
    centre = array(struct(*_mean_position()))
    junction_sections = network_sections.where(isnotnull("junction_id"))
    junctions = _summarise_elements(
        junction_sections, "junction", centre, connects="lane_id"
    )

    line = col("centre_line")
    segment_lengths = zip_with(line, F.slice(line, 2, size(line)), distance_nm)
    length = aggregate(array_compact(segment_lengths), lit(0.0), lambda acc, x: acc + x)
    properties = struct("kind", "length_nm", "width_nm", "n_transits", "n_vessels")
    return (
        lanes.unionByName(junctions)
        .withColumn("length_nm", length)
        .withColumn("feature", path_feature(line, properties))
    )
