"""Distance joins implemented as equi-joins on grid cells, so only nearby points are compared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    posexplode,
    radians,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from searoom.functions.clock import seconds_between
from searoom.functions.geo import (
    EARTH_RADIUS_NM,
    NM_PER_DEGREE,
    cartesian_nm,
    distance_nm,
    point,
)

# Dense cells are split into blocks of this size, and each block pair is compared independently.
MAX_POINTS_PER_BLOCK = 1000

# Cell side in multiples of the search distance. Wider cells mean fewer copies of each point
# and more comparisons within each cell.
CELL_SIZE_FACTOR = 6

# Added to every search distance so that floating-point error cannot drop boundary points.
EPSILON = 1e-6

CUBE_KEY = ["x_cube", "y_cube", "z_cube"]


def _split_cells_into_blocks(
    points: DataFrame, cell_cols: Sequence[str], owner: str, block_points: int
) -> DataFrame:
    """Drop single-owner cells and split the rest into ``n_blocks`` blocks, ordered by latitude."""
    other_cols = [name for name in points.columns if name not in cell_cols]
    ordered_window = Window.partitionBy(*cell_cols).orderBy(
        *dict.fromkeys(["latitude", "longitude", *other_cols])
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return points.select(
        "*",
        floor((row_number().over(ordered_window) - 1) / block_points).alias("block"),
        ceil(count("*").over(full_window) / block_points).alias("n_blocks"),
        (F.min(owner).over(full_window) < F.max(owner).over(full_window)).alias(
            "is_shared"
        ),
    ).filter("is_shared")


def find_pairs_in_cells(
    points: DataFrame,
    cell_cols: Sequence[str],
    min_nm: float = 0.0,
    owner: str = "mmsi",
    block_points: int = MAX_POINTS_PER_BLOCK,
) -> DataFrame:
    """Find pairs of points that match on ``cell_cols`` and have different ``owner`` values.

    Returns the cell columns and the structs ``a`` and ``b``, which hold each point's remaining
    columns; ``a`` has the smaller owner. Filter the result immediately to avoid materialising it.
    Pairs closer than ``min_nm`` may be omitted.

    Most cells contain one vessel and are dropped after a single linear pass. The rest are split
    into blocks, and each block pair (a *tile*) is shuffled separately, which spreads skewed cells
    such as busy harbours across many tasks. Tiles less than ``min_nm`` across are pruned, which
    removes large clusters of points that report the same default position.
    """
    block = col("block")
    n_blocks = col("n_blocks")
    step = col("step")
    point_struct = struct(*[name for name in points.columns if name not in cell_cols])
    tile_cols = {
        "a_block": (block + greatest(-step, lit(0))) % n_blocks,
        "b_block": (block + greatest(step, lit(0))) % n_blocks,
    }
    height, width = (F.max(axis) - F.min(axis) for axis in ("latitude", "longitude"))
    return (
        _split_cells_into_blocks(points, cell_cols, owner, block_points)
        .withColumn("step", explode(sequence(1 - n_blocks, n_blocks - 1)))
        .withColumns(tile_cols)
        .repartition(*cell_cols, *tile_cols)
        .groupBy(*cell_cols, *tile_cols)
        .agg(
            collect_list(when(block == col("a_block"), point_struct)).alias("a_points"),
            collect_list(when(block == col("b_block"), point_struct)).alias("b_points"),
            (radians(hypot(height, width)) * EARTH_RADIUS_NM).alias("at_most_nm"),
        )
        .filter(col("at_most_nm") >= min_nm - EPSILON)
        .select(*cell_cols, explode("a_points").alias("a"), "b_points")
        .select(*cell_cols, "a", explode("b_points").alias("b"))
        .filter(col(f"a.{owner}") < col(f"b.{owner}"))
    )


def find_pairs_within_radius(
    points: DataFrame,
    radius_nm: float,
    same: Sequence[str] = (),
    max_seconds: int | None = None,
    min_nm: float = 0.0,
    owner: str = "mmsi",
    block_points: int = MAX_POINTS_PER_BLOCK,
) -> DataFrame:
    """Find all unique point pairs with different owners within ``radius_nm``, anywhere on Earth.

    The points must also match on the ``same`` columns and be at least ``min_nm`` and, if given, at
    most ``max_seconds`` apart. Returns the ``same`` columns, the structs ``a`` and ``b`` (see
    ``find_pairs_in_cells``) and ``pair_distance_nm``.

    Each point is replicated to every cell within half the search distance, so nearby points always
    share a cell. To avoid duplicates, only the lowest shared cell emits the pair: the one where,
    on each axis, at least one of the two points is in its own lowest cell.
    """
    axes = {name: (value, radius_nm) for name, value in cartesian_nm(point()).items()}
    if max_seconds is not None:
        axes = {"t": (unix_seconds("timestamp"), max_seconds), **axes}

    gridded = points.withColumns({name: value for name, (value, _) in axes.items()})
    offset_mask = lit(0)
    for name, (_, max_distance) in axes.items():
        cell_size = (max_distance + 2 * EPSILON) * CELL_SIZE_FACTOR
        margin = max_distance / 2 + EPSILON
        cells = sequence(
            floor((col(name) - margin) / cell_size),
            floor((col(name) + margin) / cell_size),
        )
        gridded = gridded.select(
            "*", posexplode(cells).alias(f"{name}_step", f"{name}_cell")
        )
        offset_mask = offset_mask * 2 + col(f"{name}_step")

    cell_cols = [f"{name}_cell" for name in axes]
    gridded = gridded.select(*points.columns, *cell_cols, offset_mask.alias("spill"))
    a, b = col("a"), col("b")
    candidates = find_pairs_in_cells(
        gridded, [*same, *cell_cols], min_nm, owner, block_points
    )
    in_latitude_range = (
        F.abs(a.latitude - b.latitude) <= radius_nm / NM_PER_DEGREE + EPSILON
    )
    pairs = candidates.filter((a.spill.bitwiseAND(b.spill) == 0) & in_latitude_range)
    if max_seconds is not None:
        pairs = pairs.filter(
            F.abs(seconds_between(a.timestamp, b.timestamp)) <= max_seconds
        )
    pair_distances = pairs.select(
        *same, a, b, distance_nm(a, b).alias("pair_distance_nm")
    )
    return pair_distances.filter(col("pair_distance_nm").between(min_nm, radius_nm))


def _cube_index(coordinate: Column, side_nm: Column | float) -> Column:
    # Spark packs smallint join keys into a single long, which enables its fastest hash join.
    return floor(coordinate / side_nm).cast("smallint")


def with_cube(points: DataFrame, sides_nm: Sequence[int]) -> DataFrame:
    """Replicate each point once per grid size, adding ``cube_side`` and ``CUBE_KEY`` columns."""
    axes = cartesian_nm(point())
    side = col("cube_side")
    return (
        points.withColumns(axes)
        .withColumn("cube_side", explode(lit(list(sides_nm)).cast("array<smallint>")))
        .withColumns({f"{axis}_cube": _cube_index(col(axis), side) for axis in axes})
        .drop(*axes)
    )


def with_cubes_around(
    circles: DataFrame, centre: Column, radius_nm: Column | float
) -> DataFrame:
    """Replicate each circle to every ``CUBE_KEY`` it may overlap on its ``cube_side`` grid."""
    side = col("cube_side")
    axes = cartesian_nm(centre)
    circles = circles.withColumns(axes)
    for axis in axes:
        low = greatest(col(axis) - radius_nm - EPSILON, lit(-EARTH_RADIUS_NM))
        high = least(col(axis) + radius_nm + EPSILON, lit(EARTH_RADIUS_NM))
        cubes = sequence(_cube_index(low, side), _cube_index(high, side))
        circles = circles.withColumn(f"{axis}_cube", explode(cubes))
    return circles.drop(*axes)
