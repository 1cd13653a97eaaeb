"""Corpus operators against brute-force versions, on small rows made up here."""

import hashlib
import random
import subprocess
import sys
import zlib
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import decontamination, encoding, language, merkle, near_duplicates, packing, placement, pseudo_likelihood, token_counts
from tidemark.llm.encoding import TextEncoder, tokenizer_path

ODD_TEXTS = [None, "", " ", "\n\n", "word", "a b c d", "12 34", "é ﬁ Σ ", "tab\there  and   runs \n\n of  space", "it's  'll <|endoftext|> x"]


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = made_up_words(1, 120)
    edited = base[:]
    edited[60] = "changed"
    half = base[:60] + made_up_words(2, 60)
    return [*ODD_TEXTS, *(" ".join(x) for x in (base, edited, base, half, made_up_words(3, 3000), ["same"] * 500))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns share names with the operators' own columns.
    rows = [(k, text, "x", 1.0, "y") for k, text in enumerate(texts)] + [(None, "a row without an id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score double, digest string")


def ids_of(name, text, special_names_are_text=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_names_are_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special_names_are_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, texts, special_names_are_text, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_PIECES", 500)
    encoder = TextEncoder(tokenizer_path(name), special_names_are_text)
    names = [token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()]
    texts = [*texts, *(f"a {name} b{name}c {name.upper()}\n" for name in names)]
    # One by one, so that the stores run full and are used again.
    encoded = [next(encoder.encode_all([text])) for text in texts + texts]
    assert [list(memoryview(x).cast("I")) for x in encoded] == [ids_of(name, text, special_names_are_text) for text in texts] * 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_column_is_encoded_like_its_texts(name, texts, monkeypatch):
    """Made-up texts with odd spaces, accents and line ends, many of them in a chunk; long words are not kept."""
    monkeypatch.setattr(encoding, "CHUNK_BYTES", 2_000)
    rng = random.Random(4)
    parts = ["Été", "straße,", "İi", "ǅ", "e\u0301a", "end.\nNext", "end.\n\nNext", "it's", "", "", "\u00a0x", "\n", "a-b-c", "12,5", "x" * 90, "日本"]
    texts = [*texts, None, *(" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300))]
    encoder = TextEncoder(tokenizer_path(name))
    encoded = list(encoder.encode_all(pa.array(["left out", *texts], pa.string()).slice(1)))
    plain = Tokenizer.from_file(tokenizer_path(name))
    assert [list(memoryview(x).cast("I")) for x in encoded] == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert max(map(len, encoder.pieces.to_pylist())) <= encoding.MAX_PIECE_BYTES


def test_encoding_needs_little_memory_for_texts_of_many_words():
    """Made-up text of over a million different words, encoded in a process of its own."""
    code = """if True:
        import random, resource, sys
        import pyarrow as pa
        from tidemark.llm.encoding import TextEncoder
        rng = random.Random(6)
        texts = pa.array([" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(1000)) for _ in range(1500)])
        encoder = TextEncoder(sys.argv[1])
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        assert sum(len(ids) > 4000 for ids in encoder.encode_all(texts)) == len(texts)
        print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) >> 10)
    """
    done = subprocess.run([sys.executable, "-c", code, tokenizer_path("byte_bpe_50k.json")], capture_output=True, text=True, check=True,
                          cwd=Path(encoding.__file__).parents[2])
    assert int(done.stdout) < 400


def test_packing_places_every_token_once(spark, docs, texts):
    rows = packing.pack_documents(spark, docs, tokenizer_path("byte_bpe_50k.json"), capacity=64).collect()
    for doc_id, text in enumerate(texts):
        ids = [*ids_of("byte_bpe_50k.json", text), 2]
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert all(r["length"] == 64 for r in own[1:])
        for r in own:
            piece = ids[r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        assert sum(r["length"] for r in own) == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1 + sum(sequences.values()) / 64 * 1.05


def test_packing_plan_uses_every_length_and_stays_near_the_bound():
    rng = random.Random(5)
    counts = {length: rng.randint(1, 90) for length in range(1, 1025)}
    layouts = packing.pack_lengths(counts, 1024)
    used = {}
    for bins, runs in layouts:
        assert bins > 0 and sum(length * times for length, times in runs) <= 1024
        for length, times in runs:
            used[length] = used.get(length, 0) + bins * times
    assert used == counts
    assert sum(bins for bins, _ in layouts) <= 1.01 * sum(k * n for k, n in counts.items()) / 1024 + 1


def test_limit_totals_equal_sums_over_documents(spark, docs, texts):
    totals = token_counts.limit_totals(token_counts.length_histogram(docs, tokenizer_path("byte_bpe_50k.json"))).cache()
    lengths = [len(ids_of("byte_bpe_50k.json", t)) for t in [*texts, "a row without an id"]]
    assert sorted(r["context_limit"] for r in totals.collect()) == sorted(set(lengths))
    for r in totals.collect():
        limit = r["context_limit"]
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert r["documents_longer"] == sum(n > limit for n in lengths)
        assert r["share_whole"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_counts.totals_at(totals, 100).first()["tokens_kept"] == sum(min(n, 100) for n in lengths)


def five_word_shingles(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (text or "").translate(table).encode().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS[:]
    for group in range(6):
        words = made_up_words(group, rng.choice([4, 9, 40, 200]))
        for _ in range(9):
            words = words[:]
            words[rng.randrange(len(words))] = made_up_words(rng.randrange(10**6), 1)[0]
            texts += [" ".join(words)] * rng.randint(1, 2)
    sets = [five_word_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == label
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (k == r["component_id"]) for k, r in found.items())


def test_only_texts_of_candidate_pairs_are_moved(spark, monkeypatch):
    keys = [-2**63, -65, -1, 0, 63, 64, 2**63 - 1, *random.Random(3).sample(range(10**15), 200)]
    wanted = spark.createDataFrame([(k,) for k in keys], "key long")
    texts = spark.createDataFrame([(k, b"made up") for k in [*keys, keys[0], *range(10**16, 10**16 + 5_000)]], "key long, text binary")
    found = [r["key"] for r in near_duplicates.possibly_wanted(texts, wanted, len(keys)).collect()]
    assert sorted(k for k in found if k in keys) == sorted([*keys, keys[0]])
    assert len(found) < 1_000
    monkeypatch.setattr(near_duplicates, "MAX_FILTER_BITS", 64)
    assert set(keys) <= {r["key"] for r in near_duplicates.possibly_wanted(texts, wanted, len(keys)).collect()}


def test_near_duplicates_accept_missing_ids_and_empty_tables(spark, docs, texts):
    assert near_duplicates.near_duplicates(spark, docs).count() == len(texts) + 1
    assert near_duplicates.near_duplicates(spark, docs.limit(0)).count() == 0


def test_one_document_of_a_group_stays_and_shared_ids_lose_no_other_text(spark):
    copied, other = " ".join(made_up_words(31, 40)), " ".join(made_up_words(32, 40))
    rows = [(1, copied, "x"), (2, copied, None), (2, other, "x"), (3, None, "x"), (None, copied, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_row string")
    kept = near_duplicates.keep_first(spark, docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]}


def test_benchmark_items_are_found_and_clean_documents_left(spark):
    item = made_up_words(11, 30)
    changed = item[:]
    changed[29] = "other"
    other = made_up_words(12, 400)
    docs = spark.createDataFrame([
        (1, " ".join(other[:50] + item + other[50:])), (2, " ".join(other[:9] + changed).upper()), (3, " ".join(other)),
        (4, " ".join(other + item[:12])), (5, None), (6, ""), (7, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, ""), (12, "two words")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 9), (2, 9), (7, 9)}
    assert found[1, 9]["first_word"] == 50 and found[1, 9]["similarity"] == 1
    kept = decontamination.remove_contaminated(docs, items, items_per_pass=2)
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_language_is_told_by_words_and_by_letters_of_unseen_words(spark):
    # Two made-up languages with letters of their own.
    rng = random.Random(3)
    sound = {"aa": "abcde", "bb": "efghi"}

    def text(lang, n):
        return " ".join("".join(rng.choices(sound[lang], k=rng.randint(2, 6))) for _ in range(n))

    rows = [(lang, text(lang, 30)) for lang in sound for _ in range(40)] + [(None, "xyz"), ("aa", None)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["aa", "bb"]
    held_out = [(lang, text(lang, 20)) for lang in sound for _ in range(50)]
    docs = spark.createDataFrame([*held_out, ("und", None), ("und", "12 ²"), ("und", "")], "score string, text string")
    found = language.predict(docs, model, keep=[]).collect()
    right = sum(r["lang_pred"] == lang for r, (lang, _) in zip(found, [*held_out, *[("und", None)] * 3]))
    assert right >= 101 and all(0 <= r["score"] <= 1 for r in found)
    assert language.keep_identified(docs, model).count() == 100
    nothing = language.train(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r["lang_pred"] for r in language.predict(docs, nothing, keep=[]).collect()} == {"und"}


def test_a_small_language_is_learned_beside_a_large_one(spark):
    # Made-up languages: one row in 400 is in the small one, which has words and letters of its own.
    rng = random.Random(4)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=rng.randint(3, 6))) for _ in range(20))

    rows = [("large", text("abcdefgh")) for _ in range(3990)] + [("small", text("стуф")) for _ in range(10)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = language.train(labelled, max_rows=60, max_words=40, max_grams=40)
    assert model.languages == ["large", "small"]
    docs = spark.createDataFrame([(text("стуф"),) for _ in range(20)], "text string")
    assert {r["lang_pred"] for r in language.predict(docs, model, keep=[]).collect()} == {"small"}
    assert language.keep_identified(docs, model).count() == 20
    # Every language keeps its own most frequent words, however many languages there are.
    many = spark.createDataFrame([(f"l{k}", f"common{chr(97 + k)} " * 5 + f"rare{chr(97 + k)}") for k in range(26)], "lang string, text string")
    kept = language.train(many, max_rows=100, max_words=1, max_grams=5).words.rows
    assert set(kept) == {f"common{chr(97 + k)}" for k in range(26)}
    shares = language.sampled_shares({"a": 10, "b": 1000, "c": 100_000}, 500)
    assert shares["a"] == 1 and 1000 * shares["b"] == pytest.approx(100_000 * shares["c"]) == pytest.approx(245)


def test_shards_share_slots_evenly_and_few_move():
    names = [f"s{k}" for k in range(10)]
    before = placement.lookup_table(names, 1009)
    after = placement.lookup_table(names[:-1], 1009)
    assert {before.count(k) for k in range(10)} <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.2 * 1009


def test_placement_is_the_same_for_equal_ids(spark, docs, texts):
    placed = placement.place(docs.union(docs), ["a", "b", "c"], 101).collect()
    assert len(placed) == 2 * len(texts) + 2
    assert len({(r["doc_id"], r["shard"]) for r in placed}) == len(texts) + 1


def test_fingerprints_tell_equality_and_locate_edits(spark):
    long = "\n".join(" ".join(made_up_words(k, 40)) for k in range(6))
    edited = long.replace("\n", "\nnew ", 1)
    rows = [(long, long), (long, edited), ("", None), ("a", "b"), ("a\n\nb", "a\nb"), ("x." * 99, "x." * 98)]
    df = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", merkle.fingerprint(F.col("a")).alias("fa"), merkle.fingerprint(F.col("b")).alias("fb"))
    found = df.select("a", "b", "fa", "fb", merkle.likeness(F.col("fa"), F.col("fb")).alias("near"),
                      merkle.changed_paragraphs(F.col("fa"), F.col("fb")).alias("changed")).collect()
    assert all((r["fa"] == r["fb"]) == ((r["a"] or "") == (r["b"] or "")) for r in found)
    assert found[0]["near"] == found[2]["near"] == 1 and found[3]["near"] == 0 and 0.7 < found[1]["near"] < 1
    assert [tuple(p) for p in found[1]["changed"]] == [(0, 1)] and found[0]["changed"] == []


@pytest.mark.parametrize("kind", ["md5", "sha256"])
def test_texts_whose_leaf_hashes_start_alike_have_their_own_roots(spark, kind):
    seen, k = {}, 0
    while (start := hashlib.new(kind, str(k).encode()).hexdigest()[:8]) not in seen:
        seen[start] = k
        k += 1
    pair = spark.createDataFrame([(str(seen[start]),), (str(k),)], "text string")
    roots = {r[0].split(":")[0] for r in pair.select(merkle.fingerprint(F.col("text"))).collect()}
    assert len(roots) == 2


def test_likelihood_prefers_words_in_their_order(spark):
    rng = random.Random(2)
    words = made_up_words(21, 60)
    following = {w: rng.sample(words, 2) for w in words}

    def chain(n):
        found = [rng.choice(words)]
        while len(found) < n:
            found.append(rng.choice(following[found[-1]]))
        return found

    rows = [(k, " ".join(chain(300))) for k in range(600)]
    test = chain(300)
    rows += [(1000, " ".join(test)), (1001, " ".join(rng.sample(test, 300))), (1002, None), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in pseudo_likelihood.score_documents(spark, docs, tokenizer_path("byte_bpe_50k.json")).collect()}
    assert found[1000]["log_likelihood"] > found[1001]["log_likelihood"] + 30
    assert found[1002]["n_tokens"] == 0 and found[1003]["mean_log_likelihood"] is None
    assert pseudo_likelihood.score_documents(spark, docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_likelihood_tells_rare_words_apart(spark):
    # Made-up text: over 1,000 common words, and two rarer ones that often stand together.
    common = [f"{a}{b}" for a in made_up_words(41, 50) for b in made_up_words(42, 30)]
    rows = [(k, " ".join(common)) for k in range(100)]
    rows += [(100 + k, "quartz violin " * 20) for k in range(3)] + [(200, "quartz violin " * 20), (201, "walrus pepper " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(
        spark, docs, tokenizer_path("byte_bpe_50k.json")).collect()}
    assert found[200] > found[201] + 0.5


def test_every_token_is_a_training_target_once():
    seen = []

    class Recorder:
        def train(self, tokens, places):
            seen.extend(tokens[places].tolist())

    texts = [range(0, 20_000), [], range(20_000, 20_003)]
    pseudo_likelihood.train_on(Recorder(), [array("H", ids).tobytes() for ids in texts], 50_000)
    assert sorted(seen) == list(range(20_003))


def test_tokens_that_a_network_never_met_take_no_space_when_copies_are_gathered():
    network = pseudo_likelihood.Network(50_000)
    pseudo_likelihood.train_on(network, [array("H", range(300)).tobytes()], 50_000)
    moved = network.moved()
    assert moved.any() and len(zlib.compress(moved, 1)) < moved.nbytes / 50
    assert abs(pseudo_likelihood.first_weights(len(moved)) + moved - network.flat).max() < 1e-6
