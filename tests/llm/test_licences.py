from collections import Counter

from reelmill.llm import queries
from reelmill.llm.licences.scan import scan_licences
from reelmill.llm.licences.templates import NOTICES
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    split_normalized_words,
    generate_text,
    read_table_rows,
    count_row_occurrences,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def find_base_phrase_matches(text: str | None) -> list[tuple[int, str]]:
    words = split_normalized_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def test_licence_labels_matches_brute_force(spark, larger_dir):
    results_by_id = {
        row.doc_id: row for row in queries.licence_labels(spark, larger_dir).collect()
    }
    for row in read_table_rows(larger_dir):
        matches, actual = find_base_phrase_matches(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        expected = (
            len(split_normalized_words(row["text"])),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert actual[1:6] == (*expected, ",".join(sorted(labels)))
        extra_phrases = {
            "mit license": "mit",
            "apache license": "apache-2.0",
            "by nc": "cc-by-nc",
            "version 3": "gpl-3.0",
        }
        labels |= {
            label
            for phrase, label in extra_phrases.items()
            if f" {phrase} " in f" {' '.join(split_normalized_words(row['text']))} "
        }
        assert actual.labels == ",".join(sorted(labels))
        assert 0.5 <= actual.score <= 1 if labels else actual.score == 0
    assert not results_by_id


def test_finds_base_phrases_in_edge_case_rows(spark, at_scale):
    rows = make_edge_case_documents() + [
        make_document(1, "CC-BY cc by, CC_BY; ccby by cc"),
        make_document(1, "CC-BY cc by, CC_BY; ccby by cc"),
        make_document(None, "ALL\nRIGHTS   Reserved"),
        make_document(
            2,
            "rights reserved, all rights are reserved, general public licenses, écc by, all rights",
        ),
        make_document(3, "cc by " * 20_000),
    ]
    scanned_rows = scan_licences(documents(spark, rows)).collect()
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            *((match.start, match.label) for match in row.matches if match.is_base),
        )
        for row in scanned_rows
    )
    assert actual == Counter(
        (
            row["doc_id"],
            len(split_normalized_words(row["text"])),
            *find_base_phrase_matches(row["text"]),
        )
        for row in rows
    )


def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    cases = {
        "This code is licensed under the MIT license.": "mit",
        "* Redistribution and use in source and binary forms, with or without any\n* changes, are permitted provided "
        "that the following conditions are met": "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are not permitted provided "
        "that the following conditions are met": "",
        "Licensed under the Apache License, Version 1.1": "",
        "Er kam mit License und Ausweis": "",
    }
    rows = [
        make_document(i, f"{generate_text(i, 30)} {text} {generate_text(99, 30)}")
        for i, text in enumerate(cases)
    ]
    scanned_df = scan_licences(documents(spark, rows)).selectExpr(
        "doc_id", "array_join(labels, ',') AS labels"
    )
    assert count_row_occurrences(scanned_df, "doc_id", "labels") == Counter(
        enumerate(cases.values())
    )


def test_every_notice_matches_itself(spark):
    scanned_df = scan_licences(
        documents(
            spark, [make_document(i, notice.text) for i, notice in enumerate(NOTICES)]
        )
    )
    assert all(
        NOTICES[row.doc_id].label in row.labels and row.score == 1
        for row in scanned_df.collect()
    )


def test_handles_empty_input(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
