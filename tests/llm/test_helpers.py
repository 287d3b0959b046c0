from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from crewledger.llm.arrays import (
    concat_lowercase,
    to_letter_code_points,
    slice_by_bytes,
    split_words,
)
from crewledger.llm.spans import redact
from crewledger.operators.stars import local_components
from crewledger.operators.tiles import compare_in_tiles
from tests.llm.corpora import reference_component_ids, words_of
from tests.support import rows_of

TEXTS = st.lists(
    st.text(st.sampled_from("aZé İ\t\n\x0b\x1c 😀1") | st.characters(codec="utf-8")),
    min_size=2,
)
property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(TEXTS)
def test_words_and_letters_preserve_row_alignment_in_sliced_arrays(texts):
    array, texts = pa.array(texts)[1:], texts[1:]
    words, row_indices = split_words(array)
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in words_of(text)
    ]
    assert list(zip(row_indices, words.to_pylist(), strict=True)) == expected
    concatenated, offsets = concat_lowercase(array, gap=1)
    code_points = to_letter_code_points(concatenated)
    assert np.diff(offsets, append=len(code_points)).tolist() == [
        len(text) + 1 for text in texts
    ]


@property_test_settings
@given(TEXTS, st.integers(1, 40))
def test_slices_cover_all_rows_within_byte_limit(texts, max_bytes):
    batches = [
        texts[row_slice] for row_slice in slice_by_bytes(pa.array(texts), max_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(
        batch and len("".join(batch[1:]).encode()) <= max_bytes for batch in batches
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_components_match_reference(edges):
    nodes, roots = local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots, strict=True)) == reference_component_ids(
        sum(edges, ()), edges
    )


def test_tiles_compare_each_pair_once_and_have_bounded_size(spark):
    def cross_join(left: pa.Table, right: pa.Table) -> pa.Table:
        left_ids, right_ids = zip(
            *product(left["id"].to_pylist(), right["id"].to_pylist()), strict=True
        )
        return pa.table(
            {
                "ours": left_ids,
                "theirs": right_ids,
                "rows": [left.num_rows + right.num_rows] * len(left_ids),
            }
        )

    skewed_df = spark.range(200).withColumn("key", greatest("id", lit(189)))
    left = skewed_df.filter("id % 2 = 0")
    right = skewed_df.filter("id < 195")
    pairs_df = compare_in_tiles(
        left,
        right,
        ["key"],
        cross_join,
        "ours long, theirs long, rows long",
        row_id="id",
        block_size=10,
    )
    assert rows_of(pairs_df, "ours", "theirs") == rows_of(
        left.join(right.toDF("other", "key"), "key"), "id", "other"
    )
    assert pairs_df.agg(F.max("rows")).first()[0] < 45


def test_redaction_merges_overlapping_spans_and_uses_code_point_offsets(spark):
    cases = {
        "😀_d": ("😀bcd", [(1, 3)]),
        "_f_": ("abcdefg", [(2, 3), (6, 7), (0, 4), (3, 5)]),
        "﻿_﻿b": ("﻿a﻿b", [(1, 2)]),
        "as it was": ("as it was", []),
        None: (None, []),
    }
    df = spark.createDataFrame(
        list(cases.values()), "text string, spans array<struct<start int, end int>>"
    )
    assert rows_of(df.select(redact(col("text"), col("spans"), "_"))) == Counter(
        (text,) for text in cases
    )
