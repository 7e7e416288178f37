from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from searoom.llm import queries
from searoom.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    numbered,
    create_edge_case_df,
    count_row_values,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_tokens", "n_unknown")


def count_greedy_tokens(word: bytes, vocabulary: set[bytes]) -> int:
    prefixed_word, start, n_tokens = b" " + word, 0, 0
    while start < len(prefixed_word):
        end_offsets = range(min(len(prefixed_word), start + 40), start, -1)
        start = next(
            (end for end in end_offsets if prefixed_word[start:end] in vocabulary), None
        )
        if start is None:
            return 0
        n_tokens += 1
    return n_tokens


def brute_force_token_counts(rows: list[dict], vocabulary: set[bytes]) -> Counter:
    expected = Counter()
    for row in rows:
        counts = [
            count_greedy_tokens(word.encode(), vocabulary)
            for word in split_words(row["text"])
        ]
        expected[
            row["doc_id"], len(counts), sum(counts) + counts.count(0), counts.count(0)
        ] += 1
    return expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("ab", max_size=5)), max_size=25
    ),
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=10),
)
def test_automaton_agrees_with_greedy_longest_match(token_parts, words):
    vocabulary = {"".join(parts).encode() for parts in token_parts}
    automaton = LongestMatchAutomaton(vocabulary)
    for word in map(str.encode, words):
        assert automaton.count(word) == count_greedy_tokens(word, vocabulary)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocab_entries = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab_entries), "utf-8")
    tokenizer = Tokenizer(
        models.WordPiece({entry: i for i, entry in enumerate(vocab_entries)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["abcdz", "abcdx abcdy a", "abcd b", "éé aéè abcé"]
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    results = (
        count_tokens(create_documents_df(spark, numbered(texts)), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    expected_tokens = [tokenizer.encode(text).tokens for text in texts]
    assert [row.n_tokens for row in results] == [
        len(tokens) for tokens in expected_tokens
    ]
    assert [row.n_unknown for row in results] == [
        tokens.count("[UNK]") for tokens in expected_tokens
    ]


def test_sample_counts_match_brute_force(spark, sample_dir):
    rows = queries.load(spark, sample_dir).toArrow().to_pylist()
    expected = brute_force_token_counts(rows, set(read_vocabulary()))
    assert (
        count_row_values(queries.token_counts(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = read_vocabulary()
    counts_df = count_tokens(create_edge_case_df(spark), vocabulary)
    assert count_row_values(counts_df, *RESULT_COLUMNS) == brute_force_token_counts(
        EDGE_CASE_ROWS, set(vocabulary)
    )
    assert count_row_values(
        count_tokens(create_documents_df(spark, numbered([None])), vocabulary),
        *RESULT_COLUMNS
    ) == {(0, 0, 0, 0): 1}
    assert count_tokens(create_documents_df(spark, []), vocabulary).isEmpty()


def test_read_vocabulary_requires_path_or_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary()
