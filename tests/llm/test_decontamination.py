"""Test benchmark overlap detection against exhaustive document-to-item alignment."""

from collections import defaultdict
from itertools import combinations

from tallywell.llm import queries
from tallywell.llm.decontamination import find_contamination
from tests.llm.made_up import make_documents_df, prose, replace_words
from tests.llm.plain import assert_same_rows, split_normalized_words, ngrams, read_rows


def reference_overlaps(docs, items):
    """Yield the expected benchmark overlap summary for each document.

    Windows are indexed by their first three words: with at most two substitutions, at least one
    of them must match.
    """
    item_ids_by_window = defaultdict(set)
    windows_by_word = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words((text or "").lower())
        for window in ngrams(words, min(max(len(words), 6), 13)):
            item_ids_by_window[window] |= {item_id} - {None}
            for offset in range(3):
                windows_by_word[window[offset]].add((offset, window))
    for doc_id, text in docs:
        words, hits = split_normalized_words((text or "").lower()), set()
        for pos, word in enumerate(words):
            for offset, window in windows_by_word.get(word, ()):
                doc_window = words[pos - offset : pos - offset + len(window)]
                if offset <= pos and len(doc_window) == len(window):
                    distance = sum(map(str.__ne__, doc_window, window))
                    if distance <= 2 * len(window) // 13:
                        hits.add(
                            (
                                pos - offset,
                                pos - offset + len(window) - 1,
                                distance,
                                window,
                            )
                        )
        if not hits:
            yield doc_id, False, 0, None, None, None, ""
            continue
        starts, ends, distances, windows = zip(*hits, strict=True)
        ids = ",".join(
            map(
                str,
                sorted(
                    {
                        min(item_ids_by_window[w])
                        for w in windows
                        if item_ids_by_window[w]
                    }
                ),
            )
        )
        n_overlaps = len({hit[:2] for hit in hits})
        yield doc_id, True, n_overlaps, min(starts), max(ends), min(distances), ids


def test_overlaps_match_reference(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = reference_overlaps(
        docs, read_rows(corpus, "benchmark", "item_id", "text")
    )
    assert_same_rows(queries.benchmark_overlaps(spark, corpus), expected)


def test_tolerates_at_most_two_substitutions(spark):
    item = prose(1, 13, "zü")
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{prose(2, 3)} {replace_words(item, *positions).upper()}"
        for positions in edits
    ]
    benchmark_df = make_documents_df(spark, [item]).withColumnRenamed(
        "doc_id", "item_id"
    )
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    expected = [
        (n, len(positions) if len(positions) < 3 else None)
        for n, positions in enumerate(edits)
    ]
    assert_same_rows(result_df.select("doc_id", "substitutions"), expected)


def test_empty_benchmark_flags_no_documents(spark, empty_corpus):
    benchmark_df = spark.read.parquet(f"{empty_corpus}/benchmark.parquet")
    result_df = find_contamination(
        make_documents_df(spark, [prose(1, 40), None]), benchmark_df
    )
    assert_same_rows(result_df.select("contaminated", "item_ids"), [(False, [])] * 2)
