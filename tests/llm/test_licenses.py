import random
import re
from itertools import pairwise

import pytest

from creditloom.llm import queries
from creditloom.llm.corpus import read_table
from creditloom.llm.licenses import PHRASES, WORD_PATTERN, LicenseScan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    documents,
    generate_text,
)


def base_findings(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrases_match_consecutive_whole_words(spark):
    phrase_variants = [
        "MIT\nLicense",
        "cc cc-BY cc_by",
        "submit license",
        "mit licenseé",
        "gnu general public",
        "MİT LICENSE",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrase_variants,
        f"Apache License {generate_text(1, 9000)} GNU General-Public License",
    ]
    actual = LicenseScan(documents(spark, texts)).labels().orderBy("doc_id").collect()
    assert [row[1:6] for row in actual] == list(map(base_findings, texts))


def test_labels_line_wrapped_and_modified_notice(spark):
    # The notice is deliberately misquoted for this test.
    notice = """# Redistribution and use in source and binary
        # forms, with or without change, are permitted provided
        # that the following conditions are met. All rights reserved."""
    texts = [
        f"{generate_text(1, 37)} {notice} {generate_text(2)}",
        "Licensed under CC BY-NC 4.0.",
        "all our rights are reserved",
    ]
    actual = LicenseScan(documents(spark, texts)).labels().orderBy("doc_id").collect()
    expected = [
        ("", "all-rights-reserved,bsd", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("", "", 0),
    ]
    assert [row[5:] for row in actual] == expected


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filtering_preserves_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = list(
        {
            " ".join(rng.choices("abcde", k=size))
            for size in (2, 3, 5, 6, 8, 10)
            for _ in range(4)
        }
    )
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(60))) for _ in range(120)]
    expected = []
    for doc_id, text in enumerate(texts):
        bigrams = list(pairwise(text.split()))
        for start in range(0, len(bigrams), 10):
            for template_id, template in enumerate(templates):
                template_bigrams = set(pairwise(template.split()))
                overlap = len(template_bigrams & set(bigrams[start : start + 20]))
                if 100 * overlap >= percent * len(template_bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            "any",
                            overlap / len(template_bigrams),
                        )
                    )
    scan = LicenseScan(
        documents(spark, texts), dict.fromkeys(templates, "any"), {}, percent
    )
    assert sorted(scan.matches().collect()) == expected and len(expected) > 100


def test_scans_rows_with_duplicate_ids_independently(spark):
    rows = [
        (1, "all rights", None),
        (1, "rights reserved", None),
        *[(None, "all rights reserved", None)] * 2,
    ]
    actual = (
        LicenseScan(make_documents_df(spark, rows))
        .labels()
        .orderBy("doc_id")
        .select("doc_id", "labels")
        .collect()
    )
    assert actual == [(None, "all-rights-reserved")] * 2 + [(1, "")] * 2


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert LicenseScan(documents(spark, [])).labels().isEmpty()
    with pytest.raises(ValueError, match="2 or more words"):
        LicenseScan(documents(spark, []), {"free": "any"})


def test_query_scans_every_document(spark, dirty_data):
    expected = {
        row.doc_id: base_findings(row.text)
        for row in read_table(spark, dirty_data, "documents").collect()
    }
    assert {
        row.doc_id: row[1:6]
        for row in queries.document_licenses(spark, dirty_data).collect()
    } == expected
