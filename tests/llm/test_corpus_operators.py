"""Corpus operators against plain Python versions on small made-up texts."""

import hashlib
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, corpus_queries, fuzzy_lines, near_duplicates, personal_data, phrase_index, quality_votes,
                        token_codec, token_files, toxic_passages, url_filter, web_archive)
from strata.llm.components import connected_components
from strata.llm.staging import scratch_folder

DOCS = "doc_id long, text string, n long, key string"
WORDS = "river stone cloud lamp green seven under table walks slowly bread north window paper silver horse".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, a repeated row, copies, a near copy and a very long text; n and key clash with inner names."""
    base = prose(1, 120)
    rows = [(1, base), (2, base), (3, base + " and a little more"), (4, None), (5, ""), (6, prose(2, 30_000)), (7, prose(3, 60)),
            (7, prose(3, 60)), (8, " \n\t "), (9, "one two"), (10, prose(4, 80).upper())]
    return spark.createDataFrame([(i, t, 0, "k") for i, t in rows], DOCS)


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (3, 1), (5, None), (6, 6), *((i, i + 1) for i in range(20, 60))]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8, **{i: 20 for i in range(20, 61)}}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    hashes = near_duplicates.WordHashes()
    sets = {r["doc_id"]: set(near_duplicates.shingles((r["text"] or "").encode(), 4, hashes).tolist()) for r in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs, size=4).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found) == \
        sorted((r["doc_id"], len(sets[r["doc_id"]]), root[r["doc_id"]], root[r["doc_id"]] == r["doc_id"]) for r in rows)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_small_sets_are_compared_whatever_their_estimate():
    bits = np.array([[0] * 6, [2**64 - 1] * 6], np.uint64)  # no field is equal
    sets = [np.arange(5, dtype=np.uint64), np.arange(4, dtype=np.uint64)]
    assert near_duplicates.confirmed_links(np.array([1, 2]), bits, sets, 0.8) == [(2, 1)]


def test_phrases_and_proximity(spark, docs):
    seventh = docs.where("doc_id = 7").first()["text"].split()
    items = [("a", " ".join(seventh[10:30]).upper()), ("b", None), ("c", ""), ("d", "one, TWO"), (None, " ".join(seventh[40:53]))]
    found = {r["doc_id"]: r for r in phrase_index.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert (found[7]["n_words"], found[7]["n_hit"], found[7]["item_ids"], found[7]["contaminated"]) == (60, 33, ["a"], True)
    assert (found[9]["n_hit"], found[9]["item_ids"]) == (2, ["d"])
    assert [found[i]["n_words"] for i in (4, 5, 8)] == [0, 0, 0] and not found[4]["contaminated"]
    lists, ends = [np.array([0, 9]), np.array([2, 20])], np.array([5, 30])
    assert phrase_index.occurrences([0, 1], lists, ends).tolist() == []
    assert phrase_index.occurrences([0, 1], lists, ends, slack=1).tolist() == [0]
    empty = phrase_index.contamination(docs, spark.createDataFrame([], "item_id string, text string"))
    assert empty.agg(F.sum("n_hit")).first()[0] == 0


def test_bpe_chunks_and_round_trip(spark, docs):
    path = corpus_queries.tokenizer_file("byte_bpe_50k.tiktoken")
    plain = byte_bpe.Vocabulary(open(path, "rb").read()).encoding
    odd = spark.createDataFrame([(20, "a" * 3000, 0, ""), (21, " " * 900 + "é\n" * 800 + " " * 700, 0, "")], DOCS)
    texts = docs.unionByName(odd)
    encoded = byte_bpe.encode(texts, path, chunk=600, overlap=50)
    assert sorted((r["doc_id"], r["ids"]) for r in encoded.collect()) == \
        sorted((r["doc_id"], plain.encode_ordinary(r["text"] or "")) for r in texts.collect())
    back = byte_bpe.decode(encoded, path).collect()
    assert sorted((r["doc_id"], bytes(r["bytes"])) for r in back) == sorted((r["doc_id"], (r["text"] or "").encode()) for r in texts.collect())


def test_white_space_around_cuts_is_split_as_in_the_whole_text(spark):
    path = corpus_queries.tokenizer_file("byte_bpe_50k.tiktoken")
    plain = byte_bpe.Vocabulary(open(path, "rb").read()).encoding
    words = prose(77, 60)[:299].replace(" ", "_")
    rows = [(at * 10 + n, words[:at] + gap + words[at:]) for at in range(85, 125) for n, gap in enumerate(["\n\n", "  ", " \n ", "\n\n\n"])]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), path, chunk=100, overlap=20).collect()
    assert {r["doc_id"]: r["ids"] for r in encoded} == {i: plain.encode_ordinary(t) for i, t in rows}


@pytest.mark.parametrize("distinct", [65_536, 65_537, 100_000, 300_001])
def test_token_ids_of_large_vocabularies_come_back(distinct):
    draw = np.random.default_rng(distinct)
    ids = np.concatenate([draw.permutation(distinct), (distinct * draw.random(50_000) ** 4).astype(int)]) * 7
    assert (token_codec.decode(token_codec.encode(ids)) == ids).all()


@pytest.mark.parametrize("n", [0, 1, token_codec.BLOCK_IDS, token_codec.BLOCK_IDS * 2 + 3])
def test_codec_round_trip_and_damage(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_257).astype(np.uint32)
    data = token_codec.encode(ids)
    assert (token_codec.decode(data) == ids).all()
    if n > 1:
        with pytest.raises(ValueError):
            token_codec.decode(data[:-20] + bytes(20))


def test_token_files_keep_order(spark, docs):
    path = corpus_queries.tokenizer_file("byte_bpe_50k.json")
    manifest = token_files.write_files(docs, scratch_folder(spark, "ids"), path, end_id=2)
    rows = sorted(token_files.read_files(manifest).collect(), key=lambda r: r["start"])
    tokenizer = token_files.Tokenizer.from_file(path)
    want = [(r["doc_id"], tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in docs.orderBy("doc_id", "text").collect()]
    assert [(r["doc_id"], r["ids"]) for r in rows] == want
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(x) for _, x in want])[:-1]]


def test_tasks_of_a_worker_share_one_tokenizer():
    path = corpus_queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = token_files.worker_tokenizer(path)
    texts = ["two lamps, two lamps", "", "naïve 12"]
    assert token_files.worker_tokenizer(path) is tokenizer
    assert [x.tolist() for x in tokenizer.encode(texts)] == [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_fuzzy_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank today and then goes home to sleep well"
    rows = [(1, f"{line}\nother"), (2, line.upper() + "!\nnew one\n---"), (3, None), (4, ""), (None, "other"), (6, "12\n13\nother\nOther.")]
    found = {r["doc"]["doc_id"]: r for r in fuzzy_lines.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2]["text"] == "new one\n---" and found[2]["n_dropped"] == 1
    assert found[3]["text"] is None and found[4]["text"] == ""
    assert sum("other" in (r["text"] or "").lower() for r in found.values()) == 1
    assert found[6]["text"].startswith("12\n13")
    assert fuzzy_lines.dedupe_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_of_documents_with_repeated_or_missing_ids(spark):
    line = "seven green lamps stand near the old bridge and nobody knows who lights them at night"
    rows = [(1, "alpha\nonly here"), (1, "beta\nalpha"), (None, f"{line}\nmine"), (None, "alpha\nyours"), (5, line.replace("nobody", "somebody")),
            (8, "twice"), (8, "twice")]
    docs = spark.createDataFrame([(i, t, 7, 8, "x") for i, t in rows], "doc_id long, text string, dropped int, n_lines int, version string")
    found = fuzzy_lines.dedupe_lines(docs).collect()
    texts = sorted(((r["doc"]["doc_id"], r["text"]) for r in found), key=str)
    assert sum("alpha" in t for _, t in texts) == 1 and all(any(w in t for _, t in texts) for w in ("only here", "beta", "mine", "yours"))
    assert sum("green lamps" in t for _, t in texts) == 1 and [t for i, t in texts if i == 8] == ["twice", "twice"]
    assert all((r["doc"]["dropped"], r["doc"]["n_lines"], r["doc"]["version"]) == (7, 8, "x") for r in found)


def test_lines_with_edits_spread_over_them_are_found(spark):
    draw = random.Random(23)
    lines = []
    for i in range(60):
        line = list(prose(200 + i, 16))
        lines.append("".join(line))
        for at in draw.sample(range(len(line)), len(line) // 20):  # one letter in twenty, wherever it stands
            line[at] = draw.choice("aeiou")
        lines.append("".join(line))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = fuzzy_lines.dedupe_lines(docs).where("n_dropped = 0").count()
    assert len(similar_groups(lines)) <= kept <= len(similar_groups(lines)) + 20  # of 60 edited lines; such edits change every third word


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar_groups(lines: list[str]) -> set[frozenset]:
    """Groups of lines that chains of pairs with an edit similarity of 0.8 connect, by comparing all pairs."""
    group = {x: x for x in lines}
    for a, b in combinations(lines, 2):
        if group[a] != group[b] and edits(a, b) <= max(len(a), len(b)) // 5:
            old, new = group[a], group[b]
            group = {x: new if g == old else g for x, g in group.items()}
    return {frozenset(x for x in lines if group[x] == g) for g in group.values()}


def test_short_lines_with_replaced_words_are_found(spark):
    draw = random.Random(11)
    lines = []
    for i in range(40):
        words = prose(i, draw.choice([8, 10, 14])).split()
        lines.append(" ".join(words))
        words[draw.randrange(len(words))] = f"other{i}"
        lines.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = fuzzy_lines.dedupe_lines(docs).where("n_dropped = 0").count()
    want = len(similar_groups(lines))
    assert want <= kept <= want + 3  # of 80 lines; a pair at the limit may share no bucket


def groups_of_one_bucket(spark, lines: list[str]) -> set[frozenset]:
    """The groups found among lines that all share one bucket."""
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    firsts = fuzzy_lines.lines_of(docs).drop("norm")
    signed = fuzzy_lines.fingerprints(fuzzy_lines.lines_of(docs), 5).withColumns({f"b{b}": F.lit(b).cast("long") for b in range(fuzzy_lines.BANDS)})
    links = fuzzy_lines.similar_keys(signed, firsts, docs, 0.8)
    text = {r["key"]: lines[r["doc_id"]] for r in firsts.select("key", "doc_id").collect()}
    found = {}
    for node, component in connected_components(links, "key", "other").collect():
        found.setdefault(component, set()).add(text[node])
    alone = set(lines).difference(*found.values())
    return {frozenset(x) for x in found.values()} | {frozenset([x]) for x in alone}


def test_chains_of_edited_lines_stay_together(spark):
    lines = []
    for i in range(8):
        words = prose(40 + i, 10).split()
        for k in range(6):
            lines.append(" ".join(words))
            words[k] = f"next{i}{k}"
    assert groups_of_one_bucket(spark, lines) == similar_groups(lines)


def test_copies_near_a_reordered_line_are_compared(spark):
    lines = []
    for i in range(12):
        words = prose(80 + i, 12).split()
        lines += [" ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))]
    found = groups_of_one_bucket(spark, lines)
    assert found == similar_groups(lines) and sorted(map(len, found)) == [1] * 12 + [2] * 12


def test_one_long_word_in_common_does_not_make_lines_alike(spark):
    # made-up lines that share their longest word and nothing else
    lines = [" ".join([*(f"w{i:02}{j}" for j in range(10)), "incomprehensibilities"]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    signed = fuzzy_lines.fingerprints(fuzzy_lines.lines_of(docs), 5).select("key", "n_chars", *fuzzy_lines.ALIKE)
    others = signed.select(*(F.col(c).alias(f"other_{c}") for c in signed.columns))
    assert signed.join(others, F.col("key") < F.col("other_key")).where(fuzzy_lines.alike(0.8)).count() < 80  # of 780 pairs


def test_hash_of_a_very_long_line_counts_every_word(spark):
    docs = spark.createDataFrame([(1, "word\n" + "word " * 70_000)], "doc_id long, text string")
    found = {r["n_chars"]: [r[f"b{b}"] for b in range(fuzzy_lines.BANDS)] for r in fuzzy_lines.fingerprints(fuzzy_lines.lines_of(docs), 1).collect()}
    assert set(found) == {4, 5 * 70_000 - 1} and found[4] == found[5 * 70_000 - 1]


def test_quality_statistics_and_votes(spark, docs):
    rows = [(100 + i, prose(i, 100), 0, "") for i in range(60)] + [(200 + i, prose(i, 60).replace(" ", "%%% "), 0, "") for i in range(8)]
    found = {r["doc_id"]: r for r in quality_votes.judge_documents(docs.unionByName(spark.createDataFrame(rows, DOCS))).collect()}
    assert found[4]["n_words"] == 0 and found[4]["base_failed"] and not found[4]["kept"]
    assert found[6]["n_words"] == 30_000
    assert sum(found[i]["kept"] for i in range(100, 160)) == 60 and not any(found[i]["kept"] for i in range(200, 208))


def test_numbers_are_found_again_in_other_forms(spark):
    forms = ["2695553296", "269 5553296", "1-269-555-3296", "(269)555.3296"]  # made-up numbers
    text = "call +1 (269) 555-3296 or " + ", or ".join(forms) + ", not 2695553297 or 12695553296000"
    known = [(i, f"reach me at +1 (269) 555-{1000 + i} or {i} times") for i in range(10, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), *known, *known], "doc_id long, text string")).where("doc_id = 1").first()
    assert [text[s["start"]:s["end"]].lstrip("(") for s in found["spans"]] == ["+1 (269) 555-3296", *(f.lstrip("(") for f in forms)]
    assert {s["kind"] for s in found["spans"]} == {"phone"} and len(found["base"]) == 1


def test_personal_data_in_run_together_numbers(spark):
    # invented contact details
    text = "write to ann.lee@mail.example.com or +1 (269) 555-3296 4524132264652876 now; ip 10.2.3.4 and 10.2.3.400"
    known = [(i, f"call +1 ({i}) 555-{1000 + i} or pay 4524132264652876 soon, page {i}") for i in range(200, 260)]
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, ""), *known], "doc_id long, text string"))
    spans = {r["doc_id"]: r for r in found.collect()}
    told = lambda part: [(s["kind"], text[s["start"]:s["end"]]) for s in spans[1][part]]
    assert told("base") == [("email", "ann.lee@mail.example.com"), ("ip", "10.2.3.4")]
    assert ("phone", "+1 (269) 555-3296") in told("spans") and ("card", "4524132264652876") in told("spans")
    assert spans[2]["spans"] == spans[3]["spans"] == []


def test_best_segments_match_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        scores = np.array([draw.choice([-2.0, -1.0, 1.0, 1.5, 3.0]) for _ in range(draw.randrange(12))])

        def best(low: int, high: int) -> list[tuple[int, int, float]]:
            runs = [(scores[a:b].sum(), -(b - a), -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            total, _, _, a, b = max(runs)
            return [*best(low, a), (a, b, total), *best(b, high)]
        found = toxic_passages.best_segments(scores)
        assert sum(s for _, _, s in found) == pytest.approx(sum(s for _, _, s in best(0, len(scores))))
        assert max((s for _, _, s in found), default=0) == max((s for _, _, s in best(0, len(scores))), default=0)


def test_segments_of_long_texts_take_linear_time():
    # totals fall all the time, so every run looks for an earlier one below it
    seconds = []
    for n in (50_000, 200_000):
        started = time.perf_counter()
        found = toxic_passages.best_segments(np.tile([1.0, -2.0], n))
        seconds.append(time.perf_counter() - started)
        assert len(found) == n
    assert seconds[1] < 12 * seconds[0]


def test_toxicity_learns_and_survives_missing_labels(spark):
    # an invented insult stands for toxic words
    rows = [(i, prose(i, 80) + (" grumbleface you " * 3 if i % 4 == 0 else "")) for i in range(80)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["probability"] for r in toxic_passages.score_documents(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(80)) and max(scores[90], scores[91]) < 0.5
    assert toxic_passages.score_documents(docs, labels.limit(0)).agg(F.max("probability")).first()[0] < 0.5


def test_url_rules_and_model(spark):
    urls = ["http://a.Example.com/en/1?x", "https://www.example.com/en/", "http://shop.net/es/2", "http://com", None, "no scheme", "http://x.casino-win.example.net/de/1",
            "http://museum.example.net/de/1", "x://Y.org?q#f"]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), corpus_queries.URL_RULES).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None, None]
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("a.example.com", "/en/1", "block")
    assert [found[i]["verdict"] for i in (6, 7)] == ["block", "allow"]
    assert (found[8]["host"], found[8]["path"], found[4]["host"]) == ("y.org", "", "")


def test_archive_round_trip_and_damage(spark):
    html = "<p>é" * 50_000
    rows = [(3, "http://a/\r\nb", html), (1, None, html), (2, "u", None), (4, "u", ""), (4, "u", "")]
    manifest = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_folder(spark, "warc"))
    found = sorted(web_archive.read_archive(manifest).collect(), key=lambda r: r["page_id"])
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in found] == \
        [(1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "revisit", 2), (4, "revisit", 2)]
    assert found[0]["payload"].decode() == html and found[2]["payload_bytes"] == len(html.encode())
    member = next(web_archive.members(web_archive.open_path(manifest.first()["path"], "rb")))
    with pytest.raises(ValueError):
        web_archive.parse(re.sub(rb"HTTP/1.1 200", b"HTTP/1.1 201", member))
    assert found[0]["payload_digest"] == web_archive.base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
