"""Corpus operators against plain versions that try every possibility.  All texts are made up from random words."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tidemark.llm import decontamination, language, placement
from tidemark.llm.pseudo_likelihood import Network


def five_words(words):
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def best_window(text, item):
    """Greatest weighted similarity of any window of the item's length, and where it first occurs."""
    width, best = min(len(text), len(item)), (0.0, 0)
    for start in range(len(text) - width + 1):
        own, wanted = five_words(text[start:start + width]), five_words(item)
        both = (own & wanted).total()
        best = max(best, (both / (own.total() + wanted.total() - both), -start))
    return best


def test_benchmark_search_equals_all_windows(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    items = [rng.choices(words, k=rng.randint(20, 90)) for _ in range(12)] + [["so", "it", "goes"] * 8]
    texts = []
    for _ in range(150):
        copied = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            copied[rng.randrange(len(copied))] = rng.choice(words)
        before, after = (rng.choices(words, k=rng.choice([0, 3, 60])) for _ in range(2))
        # Some texts end inside the item, so they are shorter than it.
        texts.append((before + copied + after)[:rng.choice([40, 500, 500])])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 9), r["first_word"])
             for r in decontamination.contaminated(docs, bench, items_per_pass=5).collect()}
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            similarity, start = best_window(text, item)
            if similarity >= 0.75:
                want[d, i] = (round(similarity, 9), -start)
    assert len(want) > 50 and found == want


def plain_scores(rows, text):
    """Share of the likelihood by language, from counts kept in dictionaries."""
    words, grams = defaultdict(Counter), defaultdict(Counter)
    for lang, learned in rows:
        for word in learned.split():
            words[lang][word] += 1
            for n in range(1, language.LONGEST_GRAM + 1):
                grams[lang, n].update(f" {word} "[k:k + n] for k in range(len(word) + 3 - n))
    languages = sorted(words)

    def share(counts, unit):
        kinds = len(set().union(*counts))
        return [math.log((own[unit] + 0.5) / (own.total() + 0.5 * kinds)) for own in counts]

    total = np.zeros(len(languages))
    for word in text.split():
        by_word = [words[x] for x in languages]
        if any(word in own for own in by_word):
            total += share(by_word, word)
            continue
        for n in range(language.LONGEST_GRAM, 0, -1):
            counts = [grams[x, n] for x in languages]
            units = [u for k in range(len(word) + 3 - n) if (u := f" {word} "[k:k + n]) != " " and any(u in own for own in counts)]
            if units:
                total += np.mean([share(counts, u) for u in units], axis=0)
                break
    likelihood = np.exp(total - total.max())
    return dict(zip(languages, likelihood / likelihood.sum()))


def test_language_scores_equal_plain_counting(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdef", "bb": "defghi", "cc": "ghijab"}
    word = lambda own: "".join(rng.choices(own, k=rng.randint(1, 7)))
    rows = [(lang, " ".join(word(own) for _ in range(12))) for lang, own in letters.items() for _ in range(15)]
    texts = [" ".join(word(rng.choice(list(letters.values()))) for _ in range(rng.randint(1, 6))) for _ in range(80)] + ["xyz"]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    found = language.predict(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string"), model, ["doc_id"]).collect()
    assert len(found) == len(texts)
    for row in found:
        want = plain_scores(rows, texts[row["doc_id"]])
        assert row["score"] == pytest.approx(max(want.values()), abs=1e-4)
        assert want[row["lang_pred"]] == pytest.approx(max(want.values()), abs=1e-4)


def test_placement_equals_claiming_slots_one_by_one(spark):
    shards, size = ["north", "east", "south", "west"], 101
    owner = {}
    while len(owner) < size:
        for shard in sorted(shards):
            first, step = placement.preference(shard, size)
            free = [s for k in range(size) if (s := (first + k * step) % size) not in owner]
            if free:
                owner[free[0]] = shard
    ids = [0, 1, 2, 2, -5, 10**15, *range(50, 250)]
    found = placement.place(spark.createDataFrame([(k, "x") for k in ids], "doc_id long, text string"), shards, size).collect()
    slot = lambda k: int.from_bytes(xxhash.xxh64(k.to_bytes(8, "little", signed=True), seed=42).digest(), "big", signed=True) % size
    assert sorted((r["doc_id"], r["slot"], r["shard"]) for r in found) == sorted((k, slot(k), owner[slot(k)]) for k in ids)


@pytest.mark.parametrize("n_tokens", [9, 30])
def test_probabilities_of_all_tokens_sum_to_one(n_tokens):
    rng = np.random.default_rng(2)
    network = Network(n_tokens)
    network.w["word_bias"][...] = rng.standard_normal(network.w["word_bias"].shape)
    text = np.concatenate([[n_tokens] * 2, rng.integers(0, n_tokens, 6), [n_tokens] * 2])
    for place in range(2, 8):
        total = 0.0
        for token in range(network.per_class * network.w["to_class"].shape[1]):
            text[place] = token
            total += math.exp(network.log_probabilities(text, np.array([place]))[0])
        text[place] = 0
        assert total == pytest.approx(1, abs=1e-4)
