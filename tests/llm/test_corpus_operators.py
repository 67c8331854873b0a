"""Phrases, manifests and exact duplicates against brute force, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tablelens.llm import collocations, exact_duplicates, manifest

DOCS = "doc_id bigint, text string, lang string, rank string, size string, phrase string, node string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(seed: int, n: int) -> list[tuple]:
    """Short texts from few words, many of them equal, with empty, missing, very long and repeated ones."""
    draw = random.Random(seed)
    words = ["Red", "green", "BLUE", "é́t", "x-ray", "of", "the", "new york", "\x1c", "a\tb", "😀"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "  ", ". ", ", ", "\n", " "]) for _ in range(draw.randint(0, 12))) for _ in range(n)]
    texts += ["", None, "one very long text " * 20_000, *texts[: n // 3], *["same again"] * n]
    table = [(i * 3 - 50, t, draw.choice(["en", "de", None, "und", "en", "en"]), "r", None, "p", "q") for i, t in enumerate(texts)]
    return [*table, table[0], table[0]]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(rows(1, 400), DOCS).repartition(5)


def expected_collocations(docs: list[tuple], least: int, top: int) -> dict[str, list[tuple]]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and count[p[i:j]] <= a}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in hidden:
                score, _, left, right = min((1000 * a * n[lang] // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found[lang] = [(rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return {lang: found[lang] for lang in found if found[lang]}


@pytest.mark.parametrize(("least", "top"), [(4, 60), (30, 5)])
def test_collocations_equal_brute_force(table, least, top):
    found = defaultdict(list)
    for lang, *rest in sorted(collocations.collocations(table, least, top).collect()):
        found[lang].append(tuple(rest))
    assert found == expected_collocations(rows(1, 400), least, top)


def test_collocation_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 7 * 10**12), ("en", "b", 1, 9 * 10**12 + 1)], "group string, phrase string, length int, n bigint")
    words = spark.createDataFrame([("en", 10**15 + 7)], "group string, n_words bigint")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (counts, words))
    assert collocations.collocations(None).first()["score"] == 1000 * 3 * 10**12 * (10**15 + 7) // (7 * 10**12 * (9 * 10**12 + 1))


def test_merged_summaries_keep_every_frequent_key():
    import numpy as np

    draw = np.random.default_rng(5)
    parts = [np.unique(draw.zipf(1.3, 5000) % 100_000, return_counts=True) for _ in range(20)]
    true = Counter()
    for keys, counts in parts:
        true.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    kept, estimate, lost = collocations.merge_summaries(iter(parts), 20 * 5000 // 150 + 1)
    assert lost > 0 and len(kept) <= 20 * 5000 // 150 + 1
    assert {k for k, n in true.items() if n >= 150} <= set(kept[estimate + lost >= 150].tolist())


def test_frequent_phrases_are_written_out_by_one_of_the_blocks_that_hold_them():
    import numpy as np
    import pyarrow as pa

    held = {block: [7, 2**62, *([900] if block < 10 else []), *([2**40 + block] if block % 2 else [])] for block in range(50)}
    table = pa.Table.from_pylist([
        {"block": block, "part": 3, "keys": collocations.pack(np.diff(sorted(keys), prepend=0), 8), "counts": collocations.pack(np.full(len(keys), 2))}
        for block, keys in held.items()], collocations.COUNTED)
    found = [(block, key, n) for block, _, keys, counts in (row.values() for row in collocations.frequent_phrases(table, 20).to_pylist())
             for key, n in zip(collocations.unpack_keys(keys, 8).tolist(), collocations.unpack(counts, 8).tolist(), strict=True)]
    assert sorted((key, n) for _, key, n in found) == [(7, 100), (900, 20), (2**62, 100)]
    assert all(key in held[block] for block, key, _ in found)


def expected_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and, for every leaf, what stands left and right of its ancestors."""
    proofs, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a - a % 8 : a - a % 8 + 8]
            proofs[i].append(("".join(run[: a % 8]), "".join(run[a % 8 + 1 :])))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [a // 8 for a in at]
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [3, 1])
def test_manifest_equals_brute_force(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 8**block_levels)
    table = [(i, f"text {i}" if i % 7 else None, lang, "r", None, "", "é") for lang, n in (("en", 1161), (None, 65), ("de", 1), ("", 8), ("fr", 9), ("it", 520)) for i in range(n)]
    docs = spark.createDataFrame(random.Random(3).sample(table, len(table)), DOCS)

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1], row[6])))

    groups = [(lang, [leaf(r) for r in sorted(members, key=lambda r: r[0])]) for lang, members in groupby(sorted(table, key=lambda r: (r[2] is not None, r[2] or "")), key=lambda r: r[2])]
    trees = [expected_tree(leaves) for _, leaves in groups]
    root, tops = expected_tree([subroot for subroot, _ in trees])
    expected = {(lang, i): (h, subroot, root, proof + top) for (lang, leaves), (subroot, proofs), top in zip(groups, trees, tops, strict=True) for i, (h, proof) in enumerate(zip(leaves, proofs, strict=True))}
    made = manifest.manifest(docs, "doc_id", "lang", ["doc_id", "lang", "text", "node"], also={"lang": F.col("lang")})
    made = made.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert {(r["lang"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in made} == expected
    assert len(made) == len(table) and {r["folded"] for r in made} == {root}


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates_equal_brute_force(table, keep):
    docs = [(r[0], r[1] or "") for r in rows(1, 400)]
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text].append(doc_id)
    best = max if keep == "largest" else min
    found = exact_duplicates.exact_duplicates(table, keep).collect()
    assert sorted(tuple(r)[:3] + (r["text_sha256"],) for r in found) == sorted((i, best(groups[t]), len(groups[t]), sha(t)) for i, t in docs)
    kept = [r for r in found if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept) and sorted(r["text_sha256"] for r in kept) == sorted(map(sha, groups))


def test_exact_duplicates_by_normalised_text(spark):
    docs = spark.createDataFrame([(1, "A  b"), (2, "a b"), (None, "A b"), (3, "ab")], "doc_id bigint, text string")
    found = exact_duplicates.exact_duplicates(docs, normalise=lambda t: F.lower(F.regexp_replace(t, " +", " ")))
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()} == {(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 3, 1, True)}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    assert collocations.collocations(empty).count() == 0
    assert manifest.manifest(empty, "doc_id", "lang", ["text"]).count() == 0
    assert exact_duplicates.exact_duplicates(empty).count() == 0
