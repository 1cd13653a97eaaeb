"""The licence scan against plain Python, on small texts made up here."""

import re

from tidemark.llm import jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PERMISSION = licenses.NOTICES[3].text

TEXTS = [
    None, "", " \n", "mit", "license mit", "MIT License", "mit-license, MIT\x00LICENSE mitlicense", "éMIT License ΣMIT", "MİT LİCENSE",
    "general public license " * 50, "gnu Lesser GENERAL\tpublic\n\nLicense", "a mit license an apache license", "apache license apache",
    f"so {PERMISSION}.", PERMISSION.replace("charge", "char"), "software granted permission free charge", "Licensed under CC BY-NC 4.0.",
    "filler words here " * 20_000 + PERMISSION, "source and binary forms", "Kelvin mit license",
]


def test_scan_finds_every_phrase(spark):
    docs = spark.createDataFrame([(k, text, "x", 0) for k, text in enumerate(TEXTS)] * 2, "doc_id long, text string, labels string, n_words int")
    found = licenses.scan(docs, keep=["doc_id"]).collect()
    assert len(found) == 2 * len(TEXTS)
    for row in found:
        words = WORD.findall((TEXTS[row["doc_id"]] or "").translate(LOWER))
        places = sorted((at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        assert row["n_words"] == len(words)
        assert row["phrase_places"] == [at for at, _ in places]
        assert row["phrase_labels"] == sorted({label for _, label in places})
        assert set(row["phrase_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1
        assert (row["score"] > 0) == bool(row["labels"])


def test_notices_need_their_place_and_key_phrases(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    labels = {r["doc_id"]: r["labels"] for r in licenses.scan(docs, keep=["doc_id"]).collect()}
    assert labels[13] == labels[17] == ["mit"] and labels[16] == ["cc-by-nc"]
    assert labels[10] == ["gpl", "lgpl"]
    assert labels[14] == labels[15] == labels[18] == []


def test_license_labels_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.license_labels(spark, str(tmp_path)).count() == 0
