"""Round trips of the corpus files, on small rows made up here."""

import base64
import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import warc, wavelet
from tidemark.llm.encoding import tokenizer_path
from tidemark.session import new_workspace


def test_pages_come_back_from_archives(spark):
    long = "<p>é WARC/1.1\r\n\r\n</p>" * 20_000
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", long), (6, "u", long + "!"),
             (None, "u", "no id"), (8, "u", "\r\n0\r\n\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    path = new_workspace(spark, "archive-test")
    warc.write_archives(df, path, date="2024-01-01T00:00:00Z", segment_bytes=50_000)
    found = {r["page_id"] and int(r["page_id"]): r for r in warc.read_archives(spark, path).collect()}
    assert set(found) == {p[0] for p in pages}
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0] or 99):
        payload = (html or "").encode()
        r, origin = found[page_id], first.setdefault(payload, page_id)
        assert r["complete"] and r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["record_type"] == ("response" if origin == page_id else "revisit")
        assert r["refers_to"] == (None if origin == page_id else str(origin))
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == payload


def test_missing_segment_is_reported(spark, tmp_path):
    page = {"page_id": 1, "url": "u", "refers_to": None, "payload": b"x" * 1000}
    records = list(warc.page_records(page, "2024-01-01T00:00:00Z", 300))
    (tmp_path / "a.warc").write_bytes(b"\r\n\r\n".join(records[:1] + records[2:]) + b"\r\n\r\n")
    row = warc.read_archives(spark, str(tmp_path)).first()
    assert not row["complete"] and row["payload"] is None


@pytest.mark.parametrize("top", [1, 5, 50_000, 200_000])
def test_wavelet_matrix_answers_like_the_plain_list(top):
    ids = np.random.default_rng(top).integers(0, top, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert matrix.tokens().tolist() == ids.tolist()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == ids[::97].tolist()
    for token in {int(ids[0]), int(ids[7]), top - 1, top + 9}:
        assert matrix.positions(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 100, 2000) == int((ids[100:2000] == token).sum())


def test_token_files_hold_documents_in_order(spark):
    rows = [(9, "last one"), (3, None), (5, "five  words\nare in here"), (4, ""), (-1, "first " * 3000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    path = new_workspace(spark, "token-test")
    wavelet.write_tokens(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    found = {r["doc_id"]: r for r in wavelet.read_documents(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), 0
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_workspace(spark, "token-test")
    wavelet.write_tokens(docs.limit(0), empty, tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert wavelet.read_documents(spark, empty).count() == 0
