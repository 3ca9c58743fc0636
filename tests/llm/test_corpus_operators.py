"""Corpus operators on small made-up texts, compared with plain Python on every document."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from reviewlab.llm import backoff_scores as backoff_module
from reviewlab.llm.backoff_scores import backoff_scores
from reviewlab.operators.components import connected_components
from reviewlab.llm.decontamination import contamination
from reviewlab.llm.fingerprints import (STRETCH_DOCS, _with_follower, build_lexicon, compare_fingerprints,
                                        edited_text)
from reviewlab.llm.known_licenses import LICENSES
from reviewlab.llm.known_licenses import __file__ as known_licenses_file
from reviewlab.llm.language import language_model, predict_language
from reviewlab.llm.license_texts import find_licenses, known_licenses
from reviewlab.llm.mixing import mix_sources, token_count
from reviewlab.llm.near_duplicates import banding, near_duplicates
from reviewlab.llm.quality import quality_model, score_quality
from reviewlab.llm.sharding import assign_shards, number_slots, smallest_capacity
from reviewlab.llm.url_filters import filter_captures

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near-copies in steps, exact copies, ties, odd and very long ones."""
    rng = np.random.default_rng(7)
    vocabulary = [f"word{i}" for i in range(300)] + ["Éa", "ñu", "Ünd"]
    base = list(rng.choice(vocabulary, 120))
    found = []
    for step in range(25):  # each differs a little from the one before: a chain of links
        base[step * 4] = f"new{step}"
        found.append(" ".join(base))
    found += [found[3], found[3].upper(), None, "", " \n\t", "!!! ???", "One", "two Words", "one"]
    found += [" ".join(rng.choice(vocabulary, n)) for n in (3, 5, 40, 60, 900)]
    found.append(" ".join(rng.choice(vocabulary, 150_000)))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("big", "big", "big", "small", None)[i % 5], "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, docs, texts, nothing):
    sets = []
    for text in texts:
        w = split_words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((component[i], component[j]))
            component = [a if c == b else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(spark, nothing).count() == 0


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(100)]
    ends = {1: 0, 2: 10, 3: 12}  # similarities to the first: 86 of 106 and 84 of 108 shingles
    rows = [(i, " ".join(words[:100 - n] + [f"end{i}x{k}" for k in range(n)])) for i, n in ends.items()]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    for percent in (50, 80, 85, 95):
        bands, length = banding(percent)
        assert (1 - (percent / 100) ** length) ** bands <= 4e-5 and bands * length <= 256


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 50)] + [(70, 70)]
    edges = spark.createDataFrame(path + star + path[:3], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 50)}, 70: 70}


def test_contamination_matches_every_window(spark, docs, texts, nothing):
    items = [(1, " ".join(texts[0].split()[5:30])), (2, texts[-1][:400].upper()), (3, "two, words!"),
             (4, None), (5, "..."), (6, "absent words only"), (2, texts[-1][:400].upper())]
    table = spark.createDataFrame(items, "item_id long, text string")
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    got = {r.doc_id: r for r in contamination(spark, docs, table).collect()}
    for i, text in enumerate(texts):
        w, hit, met = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    met |= windows[tuple(w[j:j + n])]
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(w), len(hit), len(met), digest, bool(hit)), i
    assert contamination(spark, docs, table.limit(0)).where("contaminated").count() == 0
    assert contamination(spark, nothing, table).count() == 0


@pytest.mark.parametrize("changed", [3, 5, 8])
def test_proximity_match_of_a_changed_passage(spark, changed):
    words = [f"w{i}" for i in range(12)]
    altered = " ".join(["extra" if i == changed else w for i, w in enumerate(words)])
    apart = " other" * 20
    common = apart.join(2 * [w for w in words if w != "w5"])  # makes w5 the rarest word
    docs = spark.createDataFrame([(1, altered), (2, "w5 alone"), (3, common)],
                                 "doc_id long, text string")
    item = spark.createDataFrame([(1, " ".join(words)), (2, "extra")], "item_id long, text string")
    got = {r.doc_id: (r.n_items, r.n_near_items) for r in contamination(spark, docs, item).collect()}
    assert got == {1: (1, 1), 2: (0, 0), 3: (0, 0)}


def test_passage_with_a_word_put_in_is_met_nearby(spark):
    words = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join(words[:6] + ["new"] + words[6:])), (2, " ".join(words))],
                                 "doc_id long, text string")
    item = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = {r.doc_id: (r.n_items, r.n_near_items) for r in contamination(spark, docs, item).collect()}
    assert got == {1: (0, 1), 2: (1, 0)}


@pytest.mark.parametrize("order, home_bytes", [(2, 8 << 20), (2, 4000), (3, 4000)])
def test_backoff_scores_match_direct_counts(monkeypatch, docs, texts, nothing, order, home_bytes):
    monkeypatch.setattr(backoff_module, "HOME_BYTES", home_bytes)
    monkeypatch.setattr(backoff_module, "RUNS_PER_GROUP", home_bytes)
    words = [split_words(t) for t in texts]
    seen = Counter(tuple(w[i:i + n]) for w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words))

    def score(run):
        if len(run) == 1:
            return seen[run] / total
        return seen[run] / seen[run[:-1]] if seen[run] >= 2 else 0.4 * score(run[1:])

    got = {r.doc_id: r for r in backoff_scores(docs, order).collect()}
    for i, w in enumerate(words):
        want = sum(math.log(score(tuple(w[max(0, j - order + 1):j + 1]))) for j in range(len(w)))
        assert got[i].n_words == len(w) and got[i].log_score == pytest.approx(want, rel=1e-9)
        assert (got[i].mean_log_score is None) == (not w)
    assert len(got) == len(texts) and backoff_scores(nothing).count() == 0


def test_licences_in_other_dress(spark):
    mit = LICENSES["MIT"].replace("<year> <copyright holders>", "2020 Somebody")
    rows = [(1, mit.upper()), (2, " ".join(LICENSES["Zlib"].split()[6:])), (3, mit + " And more."),
            (4, None), (5, ""), (6, "// " + LICENSES["ISC"].replace("\n", "\n// ")), (1, mit)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.license_id or "") for r in find_licenses(docs, known_licenses(spark)).collect())
    assert got == [(1, "MIT"), (1, "MIT"), (2, ""), (3, ""), (4, ""), (5, ""), (6, "ISC")]


def test_long_licences_and_usual_variants(spark):
    bsd = LICENSES["BSD-3-Clause"]
    files = {f.stem: f.read_text() for f in (Path(known_licenses_file).parent / "licenses").glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(files)
    rows = [*files.items(), ("MIT", LICENSES["MIT"].split("\n", 1)[1]),
            ("MIT", LICENSES["MIT"].replace("MIT License", "The MIT License (MIT)")),
            ("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", bsd)),
            ("BSD-3-Clause", bsd.split("\n", 1)[1].replace("holders>\n", "holders>\nAll rights reserved.\n")),
            ("Apache-2.0", files["Apache-2.0"].split("   APPENDIX")[0]),
            ("GPL-2.0", files["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
                                                 "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
            ("", files["GPL-3.0"][:20_000]), ("", bsd + "4. Another clause.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license_id or "" for r in find_licenses(docs, known_licenses(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    entries = spark.sql("""SELECT * FROM VALUES
        ('ads', 'Example.com', 'add', timestamp'2024-02-01'), ('ads', 'example.com', 'remove', timestamp'2024-03-01'),
        ('spam', 'b.org/x', 'add', timestamp'2024-01-01'), ('spam', 'c.org', 'add', timestamp'2024-01-05'),
        ('spam', 'c.org', 'remove', timestamp'2024-01-05'), (NULL, NULL, 'add', NULL)
        AS t(list_name, pattern, action, dated)""")
    captures = spark.sql("""SELECT *, 1 AS lists FROM VALUES
        (1, 'http://www.EXAMPLE.com:80/a?b', timestamp'2024-01-31'), (2, 'http://www.example.com/a', timestamp'2024-02-01'),
        (3, 'http://example.com', timestamp'2024-03-01'), (4, 'https://b.org/x/y#z', timestamp'2024-05-01'),
        (5, 'https://b.org/xy', timestamp'2024-05-01'), (6, 'http://c.org/', timestamp'2024-06-01'),
        (7, NULL, timestamp'2024-06-01'), (8, 'http://b.org/x', NULL), (9, 'http://notexample.com', timestamp'2024-02-02'),
        (2, 'http://www.example.com/a', timestamp'2024-02-01') AS t(page_id, url, fetched_at)""")
    got = sorted((r.page_id, r.blocked, r.lists) for r in filter_captures(spark, captures, entries).collect())
    assert got == [(1, False, []), (2, True, ["ads"]), (2, True, ["ads"]), (3, False, []), (4, True, ["spam"]),
                   (5, False, []), (6, False, []), (7, False, []), (8, False, []), (9, False, [])]


def test_mixing_keeps_every_document_and_the_limit(spark, docs, texts, nothing):
    rows = mix_sources(spark, docs, max_repeats=2.0).select("doc_id", "pass").collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and max(r["pass"] for r in rows) <= 1
    assert len(set(rows)) == len(rows)
    sources = spark.range(4000).selectExpr("id AS doc_id", "'a b c' AS text",
                                           "if(id < 3000, 'big', 'small') AS source")
    mixed = mix_sources(spark, sources, budget=6000, max_repeats=1.5).groupBy("source").agg(
        {"doc_id": "count"}).collect()
    spent = {r[0]: r[1] * 3 for r in mixed}
    assert spent["small"] == pytest.approx(4500 * 6000 / 9000, rel=0.01) or sum(spent.values()) <= 6000
    assert sum(spent.values()) == pytest.approx(6000, rel=0.01)
    assert mix_sources(spark, nothing).count() == 0
    assert docs.select(token_count("text")).count() == len(texts)


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, texts, nothing):
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes, shards = rng.integers(1, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
        assert smallest_capacity(sizes, shards) == best
    rows = number_slots(spark, assign_shards(spark, docs, 4)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.text == texts[3]}) == 1
    assert assign_shards(spark, nothing, 4).count() == 0


def test_fingerprints_survive_an_edit(spark, docs, texts):
    rows = {r.doc_id: r for r in compare_fingerprints(spark, docs, build_lexicon(docs, min_idf=0)).collect()}
    for i, text in enumerate(texts):
        edited = edited_text(text or "", texts[i - 1] or "")
        assert rows[i].n_chars == len(text or "")
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3].fingerprint == rows[25].fingerprint
    assert rows[27].fingerprint == rows[28].fingerprint  # null and empty


def test_stretches_are_even_for_uneven_ids(spark):
    ids = [*range(3000), *range(10**12, 10**12 + 2000), 10**15]
    docs = spark.createDataFrame([(i, "a") for i in ids], "doc_id long, text string")
    rows = _with_follower(spark, docs).select("stretch", "closing", "doc_id").collect()
    assert sorted(r.doc_id for r in rows if not r.closing) == ids
    assert max(Counter(r.stretch for r in rows).values()) <= 2 * STRETCH_DOCS
    follower = {r.stretch: r.doc_id for r in rows if r.closing}
    for stretch, last in follower.items():
        lowest = min(r.doc_id for r in rows if r.stretch == stretch and not r.closing)
        assert last == max((i for i in ids if i < lowest), default=max(ids))


def test_language_and_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    parts = {"aa": ["the", "ing", "and"], "bb": ["eau", "ré", "oi"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 2)) + "#" * (i % 4 == 0) for _ in range(30)), lang,
             int(i % 4 != 0)) for i, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learned, rest = docs.where("doc_id < 150"), docs.where("doc_id >= 150")
    model = language_model(spark, learned)
    assert predict_language(rest, model).where("lang = lang_pred AND NOT rejected").count() == 50
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.rejected) for r in predict_language(odd, model).collect()} == {("und", True)}
    scored = score_quality(rest, quality_model(spark, learned, learned.select("doc_id", "quality")))
    assert scored.where("(score >= 0.5) = (quality = 1)").count() == 50
    assert score_quality(odd, quality_model(spark, learned, learned)).where("score BETWEEN 0 AND 1").count() == 3
