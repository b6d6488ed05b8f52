"""Tests for repeated passage detection against injected repeats and an index of all 50-grams."""

from __future__ import annotations

import time
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from tallframe import scratch
from tallframe.llm import families
from tallframe.llm.alignment import similar_stretches
from tallframe.llm.compact_windows import (
    compact_windows,
    shingle_hashes,
    iter_shingle_hashes,
)
from tallframe.llm.passages import RepeatedPassages
from tallframe.llm.queries import repeated_passages
from tallframe.llm.unsettled_runs import RUN_COLUMNS
from tallframe.storage import get_shared_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_table_rows
from tests.support import assert_rows_equal, override_limits


def pad_with_random_text(passage, seed, before=80, after=80):
    return f"{random_text(seed, before)} {passage} {random_text(-seed - 10**6, after)}"


def shingles(words):
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def exact_repeats(words):
    """Return (doc_id, position) for each word in a 50-gram that occurs in an earlier document."""
    first_doc_ids, repeated = {}, set()
    for doc_id, text in sorted(words.items()):
        for start in range(len(text) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(text[start : start + 50])), doc_id)
                != doc_id
            ):
                repeated |= {(doc_id, pos) for pos in range(start, start + 50)}
    return repeated


def similar_repeats(words):
    """Return (doc_id, position) for each word in a span similar to one in an earlier document.

    The two spans must share their first and last shingles.
    """
    inverted_index = defaultdict(list)
    repeated = set()
    for doc_id, text in sorted(words.items()):
        matches_by_source = defaultdict(list)
        for pos in range(len(text) - 4):
            postings = inverted_index[tuple(text[pos : pos + 5])]
            for source_id, source_pos in postings:
                matches_by_source[source_id].append((pos, source_pos))
            postings.append((doc_id, pos))
        matches_by_source.pop(doc_id, None)
        for source_id, positions in matches_by_source.items():
            for (start, source_start), (last, source_last) in combinations(
                positions, 2
            ):
                if min(last - start, source_last - source_start) >= 45:
                    target = shingles(text[start : last + 5])
                    source = shingles(words[source_id][source_start : source_last + 5])
                    if len(target & source) / len(target | source) >= 0.8:
                        repeated |= {(doc_id, pos) for pos in range(start, last + 5)}
    return repeated


def replace_words(words, positions):
    """Join ``words`` into a text, substituting synthetic words at ``positions``."""
    return " ".join(
        f"new{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def assert_sound_and_complete(passages_df, rows, find_repeats=exact_repeats):
    words = {doc_id: (text or "").encode().lower().split() for doc_id, text in rows}
    covered = set()
    for row in passages_df.collect():
        target = shingles(words[row.doc_id][row.start : row.stop])
        source = shingles(words[row.source_doc_id][row.source_start : row.source_stop])
        assert row.source_doc_id < row.doc_id and row.stop - row.start >= 50
        assert row.similarity == len(target & source) / len(target | source) >= 0.8
        covered |= {(row.doc_id, pos) for pos in range(row.start, row.stop)}
    repeated = find_repeats(words)
    assert repeated and not repeated - covered


def test_each_long_subsequence_is_in_exactly_one_window_centred_on_its_minimum():
    hashes = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    offsets = np.array([0, 60, 60, 64, 100])
    windows = list(zip(*compact_windows(hashes, offsets, 8)))
    for doc, values in enumerate(np.split(hashes, offsets[1:-1])):
        for start in range(len(values)):
            for end in range(start + 8, len(values) + 1):
                centres = [
                    c
                    for t, a, c, b in windows
                    if t == doc and a <= start <= c < end <= b
                ]
                assert centres == [start + values[start:end].argmin()]


def test_equal_hashes_do_not_inflate_window_count():
    windows = compact_windows(np.zeros(100_000, np.uint64), np.array([0, 100_000]), 46)
    assert len(windows.centre) < 3 * 100_000 / 46


def test_finds_exact_repeat_boundaries_and_ignores_short_repeats(spark, either_plan):
    passage = random_text(1, 50)
    short = random_text(2, 49)
    rows = [(n, pad_with_random_text(passage, 10 + n, before=n)) for n in range(60)]
    rows += [
        (100, pad_with_random_text(short, 100)),
        (101, pad_with_random_text(short, 101)),
        (102, f"{random_text(3, 60)} " * 3),
    ]
    expected = [(n, n, n + 50, 0, 0, 50, 1.0) for n in range(1, 60)]
    assert_rows_equal(RepeatedPassages().find(documents(spark, rows)), expected)


def test_edited_passages_match_down_to_similarity_threshold(spark):
    rows = []
    for n in range(30):
        words = random_text(n, 95).split()
        lightly_edited = [*words[:47], *["new", "words"][: n % 3], *words[48:]]
        heavily_edited = [word if pos % 16 else "new" for pos, word in enumerate(words)]
        rows += [
            (3 * n + k, pad_with_random_text(" ".join(w), 1000 + 3 * n + k))
            for k, w in enumerate([words, lightly_edited, heavily_edited])
        ]
    actual = RepeatedPassages().find(documents(spark, rows)).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(3 * n + 1, 80, 174 + n % 3, 3 * n, 80, 175) for n in range(30)],
    )
    assert all(0.8 <= row.similarity < 1 for row in actual)


def test_similar_span_can_include_only_the_middle_edit():
    words = random_text(1, 83).split()
    target, source = (
        shingle_hashes(replace_words(words, edits).encode(), 5)
        for edits in ([10, 41, 72], [])
    )
    assert list(similar_stretches(target, source, 0, 46, 0.8)) == [
        (11, 68, 11, 68, 52 / 62)
    ]


def test_verification_covers_all_similar_spans_in_edited_and_repetitive_texts():
    rng = Random(0)
    fragments = [random_text(n, 6 + 4 * n) for n in range(5)] + [
        "la " * 12,
        "tra la " * 7,
    ]
    for seed in range(60):
        words = (
            random_text(seed, 160)
            if seed % 2
            else " ".join(rng.choices(fragments, k=9))
        ).split()
        edited = replace_words(words, rng.sample(range(len(words)), 5)).split()
        del edited[rng.randrange(len(edited))]
        target, source = (
            shingle_hashes(" ".join(text).encode(), 5) for text in (edited, words)
        )
        covered = set()
        for match in similar_stretches(target, source, 0, 46, 0.8):
            left = set(target[match.start : match.stop])
            right = set(source[match.source_start : match.source_stop])
            assert match.similarity == len(left & right) / len(left | right) >= 0.8
            covered |= {(1, pos) for pos in range(match.start, match.stop + 4)}
        assert covered >= similar_repeats({0: words, 1: edited})


def test_periodic_texts_just_below_threshold_are_rejected_quickly():
    words = random_text(1, 31).split()
    target, source = (
        shingle_hashes(f"{replace_words(words, edits)} ".encode() * 300, 5)
        for edits in ([15], [])
    )
    start_time = time.process_time()
    assert list(similar_stretches(target, source, 0, 46, 0.8)) == []
    assert time.process_time() - start_time < 10


def test_batch_shingle_hashes_match_per_text_hashes():
    texts = [
        text and text.encode()
        for text in [*EDGE_CASE_TEXTS, f" {random_text(1, 9).upper()}\x0b\r\n"]
    ]
    expected = [shingle_hashes(text or b"", 2).tolist() for text in texts]
    assert [
        hashes.tolist()
        for hashes in iter_shingle_hashes(pa.array(texts, pa.binary()), 2)
    ] == expected


def test_family_comparison_prunes_alignments_without_missing_passages(monkeypatch):
    def drop_contained_matches(candidates):
        maximal, max_stop = [], 0
        for source_index, match in sorted(
            candidates, key=lambda c: (c[1].start, -c[1].stop, c[0], c[1])
        ):
            if match.stop > max_stop:
                maximal.append((source_index, match))
                max_stop = match.stop
        return maximal

    def record_alignment_call(*args):
        alignment_calls.append(args)
        return similar_stretches(*args)

    monkeypatch.setattr(families, "similar_stretches", record_alignment_call)
    rng = Random(0)
    words = random_text(1, 200).split()
    texts = [replace_words(words, rng.sample(range(200), 6)) for _ in range(200)]
    variants = [shingle_hashes(text.encode(), 5) for text in texts]
    sources = families.SourceIndex([(n, 0) for n in range(200)], variants)
    for doc_id in range(195, 200):
        target, alignment_calls = variants[doc_id], []
        matches_by_source = (
            similar_stretches(target, source, 0, 46, 0.8)
            for source in variants[:doc_id]
        )
        pairwise = [
            (n, match)
            for n, matches in enumerate(matches_by_source)
            for match in matches
        ]
        known = drop_contained_matches(
            (n, match) for n, match in pairwise if n % 10 == 9
        )
        row = {
            "doc_id": doc_id,
            "start": 0,
            "shingles": target.view(np.int64),
            "probes": range(196),
        }
        row["known"] = [
            match.as_passage((doc_id, 0), (n, 0), 5)[1:6] for n, match in known
        ]
        actual = families.FamilyComparison(46, 5, 0.8).matches(row, sources)
        assert (
            drop_contained_matches([*known, *actual])
            == drop_contained_matches(pairwise)
            != []
        )
        assert len(alignment_calls) < 40


def test_recall_is_high_at_minimum_length_and_similarity(spark):
    texts = [
        replace_words(random_text(n, 50).split(), positions)
        for n in range(1000)
        for positions in ([], [25])
    ]
    assert RepeatedPassages().find(documents(spark, enumerate(texts))).count() >= 995


def test_remove_keeps_first_occurrences_and_unique_text(spark, small_portions):
    passage = random_text(1, 70)
    long_text = random_text(2, 20_000)
    unique_text = random_text(3, 30)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"start {passage} end"),
        (21, long_text),
        (22, "la " * 3000),
    ]
    repeats = [
        (
            30,
            f"\n Keep\tthis\n{passage.upper()}\n\n{unique_text}  {passage}",
            f"\n Keep\tthis\n{unique_text}  ",
        ),
        (31, f"{long_text} tail", "tail"),
        (32, "la " * 2000, ""),
    ]
    bad_id_rows = [(None, passage), (20, f"start {passage} end"), (20, "a lesser text")]
    docs = documents(
        spark, [*unchanged, *bad_id_rows, *((n, text) for n, text, _ in repeats)]
    )
    assert_rows_equal(
        RepeatedPassages().remove(docs),
        [*unchanged, *((n, cleaned) for n, _, cleaned in repeats)],
    )


def test_cleaned_texts_can_be_tokenized_in_the_same_query(spark, codec):
    docs = documents(
        spark, [(1, random_text(1, 60)), (2, f"{random_text(1, 60)} tail")]
    )
    decoded_df = (
        RepeatedPassages().remove(docs).select(codec.decode(codec.encode("text")))
    )
    assert_rows_equal(decoded_df, [(random_text(1, 60),), ("tail",)])


def test_empty_input_returns_no_passages(spark):
    assert RepeatedPassages().find(documents(spark, [])).collect() == []


def test_finds_repeat_when_all_its_shingles_occur_in_earlier_documents(spark):
    words = random_text(1, 60).split()
    shingle_rows = [
        (n, pad_with_random_text(" ".join(words[n : n + 5]), 10 + n)) for n in range(56)
    ]
    passage_rows = [
        (100 + n, pad_with_random_text(" ".join(words), 100 + n, before=10 * n))
        for n in range(3)
    ]
    passages_df = RepeatedPassages().find(documents(spark, shingle_rows + passage_rows))
    assert_rows_equal(
        passages_df, [(101, 10, 70, 100, 0, 60, 1.0), (102, 20, 80, 100, 0, 60, 1.0)]
    )


def test_finds_edited_repeats_when_all_their_shingles_occur_in_earlier_documents(
    spark, either_plan
):
    rows = []
    for family in range(3):
        words, first_id = random_text(family, 80).split(), 1000 * (family + 1)
        texts = [
            " ".join(words[n : n + 10] + [f"pad{first_id + n}"] * 50) for n in range(76)
        ]
        texts += [
            replace_words(words, [40]),
            replace_words(words, []),
            " ".join(words[:38] + words[39:]),
        ]
        rows += [
            (first_id + n, pad_with_random_text(text, first_id + n, before=n))
            for n, text in enumerate(texts)
        ]
    passages_df = RepeatedPassages().find(documents(spark, rows))
    assert_sound_and_complete(passages_df, rows, similar_repeats)


def test_finds_all_exact_repeats_in_texts_built_from_shared_sentences(
    spark, either_plan
):
    rng = Random(0)
    sentences = [random_text(n, rng.randint(3, 25)) for n in range(7)]
    rows = [
        (n, " ".join(rng.choices(sentences, k=rng.randint(1, 25)))) for n in range(80)
    ]
    assert_sound_and_complete(RepeatedPassages().find(documents(spark, rows)), rows)


def test_search_cleans_up_intermediate_data_and_multi_pass_result_matches(
    spark, monkeypatch
):
    rng = Random(0)
    words = random_text(1, 200).split()
    variants = [(n, replace_words(words, rng.sample(range(200), 6))) for n in range(20)]
    docs = documents(spark, variants)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder.getPath()) for folder in block_manager.localDirs()]

    def get_shuffle_ids():
        return {
            file.name.split("_")[1]
            for folder in local_dirs
            for file in folder.glob("*/shuffle_*")
        }

    initial_tables = set(shared_dir.iterdir())
    initial_shuffle_ids = get_shuffle_ids()
    expected = RepeatedPassages().find(docs).collect()
    assert len(set(shared_dir.iterdir()) - initial_tables) == 1
    # Shuffle cleanup is asynchronous. The two small shuffles from the duplicate ID check remain.
    deadline = time.monotonic() + 10
    while len(get_shuffle_ids() - initial_shuffle_ids) > 2:
        assert time.monotonic() < deadline
        time.sleep(0.1)

    monkeypatch.setattr(scratch, "_MIN_PASS_ROWS", 1)
    with override_limits(spark, task_rows=50):
        assert scratch.ScratchTables(spark).passes_for(10_000, at_once=1000) == 10
        assert_rows_equal(RepeatedPassages().find(docs), expected)


def test_variant_family_does_not_materialize_a_row_per_pair_or_window(
    spark, monkeypatch
):
    def store_and_record_count(self, build, passes):
        df = store_in_passes(self, build, passes)
        # Skip the exact-run table, which grows per word rather than per document pair.
        if tuple(df.columns) != RUN_COLUMNS:
            row_counts.append(df.count())
        return df

    rng = Random(0)
    words = random_text(1, 200).split()
    variants = [
        (n, replace_words(words, rng.sample(range(200), 6))) for n in range(300)
    ]
    row_counts = []
    store_in_passes = scratch.ScratchTables.store_in_passes
    monkeypatch.setattr(
        scratch.ScratchTables, "store_in_passes", store_and_record_count
    )
    assert_sound_and_complete(
        RepeatedPassages().find(documents(spark, variants)), variants
    )
    assert max(row_counts) < 300 * 299 / 2 / 4


def test_query_is_sound_and_covers_exact_repeats(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_sound_and_complete(repeated_passages(spark, data_dir), rows)
