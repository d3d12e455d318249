import re
from collections import Counter
from random import Random

from riskengine.llm import jobs, plain_sql
from riskengine.llm.corpus import read_table
from riskengine.llm.quality_rules import (
    NGRAM_LIMITS,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, run_sql
from tests.support.compare import assert_same_rows, to_records, values

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if WORD_PATTERN.search(line) and line in lines[:i]
    ]

    def get_ngrams(n):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def get_covered_positions(starts, n):
        return {start + offset for start in starts for offset in range(n)}

    fivegram_counts = Counter(get_ngrams(5))
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            get_covered_positions(
                (
                    i
                    for i, ngram in enumerate(get_ngrams(5))
                    if fivegram_counts[ngram] > 1
                ),
                5,
            )
        ),
        "dup_line_chars": sum(
            map(len, WORD_PATTERN.findall(" ".join(duplicate_lines)))
        ),
    }
    for n in NGRAM_LIMITS:
        first_positions = {}
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(n))
            if first_positions.setdefault(ngram, i) < i
        ]
        counts[f"dup_{n}gram_chars"] = sum(
            len(words[i]) for i in get_covered_positions(duplicate_starts, n)
        )
    return counts


def distinct_words(count: int) -> str:
    return " ".join(f"word{i}" for i in range(count))


def test_counts_match_reference_implementation(spark):
    rng = Random(4)
    fragments = [
        "a",
        "b",
        "é",
        "A",
        "漢",
        "#",
        "<|>",
        "\x00",
        "abcdefgh",
        *"    \n\n\t\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(50_000, 1) + "\n" + prose(900, 1),
        "la " * 2000,
        "a b c d",
        "e a b c d e",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    for row in to_records(evaluate_quality(documents(spark, list(enumerate(texts))))):
        expected = reference_counts(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected


def test_rules_at_threshold_boundaries(spark):
    long_line = "Donaudampfschifffahrtsgesellschaft" * 2
    cases = [
        (None, True, "too_short"),
        (distinct_words(9), True, "too_short"),
        (distinct_words(10), False, ""),
        (f"a b c d e {distinct_words(40)} a b c d e", False, ""),
        (f"a b c d e {distinct_words(39)} a b c d e", True, "repeated_words"),
        (f"{long_line}\n{distinct_words(20)}\n{long_line}", False, "repeated_lines"),
        (
            f"{long_line} b c d e {distinct_words(40)} {long_line} b c d e",
            False,
            "repeated_5grams",
        ),
        (distinct_words(12) + "###", False, ""),
        (distinct_words(12) + "####", False, "symbols"),
    ]
    result_df = evaluate_quality(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert values(result_df, "doc_id", "base_failed", "failed_rules", "kept") == [
        (doc_id, base_failed, rules, not rules)
        for doc_id, (_, base_failed, rules) in enumerate(cases)
    ]


def test_filter_returns_passing_rows_unchanged(spark):
    valid_text = prose(30, 2)
    docs_df = documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text),
            (2, None),
            (3, "spam " * 50),
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "text", "kept") == [
        (doc_id, valid_text, "extra") for doc_id in (1, 1, None)
    ]
    assert (
        drop_low_quality(documents(spark, [])).isEmpty()
        and evaluate_quality(documents(spark, [])).isEmpty()
    )


def test_filter_computes_metrics_once_without_shuffle(spark, sample_dir, capsys):
    drop_low_quality(read_table(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert plan.count("on_blocks(") == 1 and "Exchange" not in plan


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.BASE_QUALITY_COUNTS, sample_dir)
    assert_same_rows(
        jobs.quality_verdicts(spark, sample_dir).select(expected.column_names), expected
    )
