"""Corpus operators on small hand-made rows, against libraries, round trips and brute force.

All texts here are made up for the tests.
"""

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import decontamination, html_blocks, html_text, imatch, language_id, lattice_lm, packing, sharding, simhash, token_counts, warc
from ledgerline.llm.neighbours import dealt_by_range

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, n_tokens string, score string"
ODD_TEXTS = [
    None, "", " ", "a", "  a \n\n b  ", "we'll don't I'VE", "x <|endoftext|> y<|endoftext|>", "日本語 です。　x", "🙂🙂 é​", "\x1c.\x1f a",
    "²³ ½ 12ab", "a" * 3000, "ab " * 4000, "==--==--" * 50, "the same text", "the same text", "the same text",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a null id, a repeated row, and extra columns named like results."""
    rows = [(i, t, "x", None) for i, t in enumerate(ODD_TEXTS)] + [(None, "the same text", None, "y"), (3, "a", "x", None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_library(odd, empty):
    library = Tokenizer.from_file(VOCABULARY)
    rows = token_counts.count_tokens(odd, VOCABULARY, 512).collect()
    expected = [(i, t or "") for i, t in [*enumerate(ODD_TEXTS), (None, "the same text"), (3, "a")]]
    tokens = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert Counter(map(tuple, rows)) == Counter((i, len(t.encode()), tokens(t), tokens(t) > 512) for i, t in expected)
    assert token_counts.count_tokens(empty, VOCABULARY).count() == 0


@pytest.mark.parametrize("chunk", [1, 7, 64])
def test_chunk_maps_compose_to_the_whole_count(chunk):
    whole, parts = token_counts.TokenCounter(VOCABULARY), token_counts.TokenCounter(VOCABULARY, chunk)
    for text in filter(None, ODD_TEXTS[:14]):
        assert parts.count(text[:2000]) == whole.count(text[:2000])


def test_packing_is_gapless_and_keeps_every_token(odd, empty):
    library = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(odd.where("doc_id <> 3"), VOCABULARY, end_id=2, capacity=64).toPandas()
    for doc, found in pieces.groupby("doc_id"):
        ids = np.array([*library.encode(ODD_TEXTS[int(doc)] or "", add_special_tokens=False).ids, 2], "<u4")
        found = found.sort_values("piece")
        assert list(found["start"]) == [0, *np.cumsum(found["length"])[:-1]] and found["length"].sum() == len(ids)
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(found["start"], found["length"])] == list(found["ids_crc32"])
        assert (found["length"][1:] == 64).all()
    for _, found in pieces.groupby("sequence_id"):
        found = found.sort_values("offset")
        assert list(found["offset"]) == [0, *np.cumsum(found["length"])[:-1]] and found["length"].sum() <= 64
    assert packing.pack_documents(empty, VOCABULARY, end_id=2).count() == 0


@pytest.mark.parametrize("lengths", [[], [64], [64] * 9, [33] * 20, [*range(1, 64)] * 50, [1] * 1000])
def test_pattern_plan_holds_the_histogram_near_the_least_number(lengths):
    plan = packing.plan_patterns(np.bincount(lengths, minlength=65))
    assert Counter(v for pattern, n in plan.items() for v in pattern for _ in range(n)) == Counter(lengths)
    assert all(sum(p) <= 64 for p in plan)
    least = max(-(-sum(lengths) // 64), sum(v > 32 for v in lengths))
    assert sum(plan.values()) <= 1.03 * least + 1


def test_simhash_groups_equal_brute_force(spark, odd, empty):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdef") for _ in range(4))
    texts = []
    for _ in range(40):
        words = [word() for _ in range(120)]
        for _ in range(draw.choice((1, 1, 2, 6))):
            texts.append(" ".join(words))
            words = [*words]
            words[draw.randrange(120)] = word()
    rows = [(i, t, None, None) for i, t in enumerate([*texts, None, "  ", ""])]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [simhash.fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(texts)
    assert simhash.near_duplicates(odd).count() == odd.count() and simhash.near_duplicates(empty).count() == 0


def test_simhash_keys_are_not_broadcast(spark, tmp_path):
    """Small files of fingerprints give many keys, too many for the driver to hold."""
    spark.range(1000).selectExpr("xxhash64(id) AS simhash").write.parquet(str(tmp_path / "prints"))
    links = simhash.near_links(spark.read.parquet(str(tmp_path / "prints")), 3)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_every_close_pair_shares_a_chain_key():
    draw = random.Random(5)
    for distance in range(1, 8):
        keys = [m % (1 << 64) for _, m in simhash.chain_keys(distance)]
        for _ in range(300):
            apart = sum(1 << b for b in draw.sample(range(64), distance))
            assert any(apart & m == 0 for m in keys)


def test_letter_ngrams_are_all_counted(monkeypatch):
    text = "Ein Haus, a2b ß 12\n\nL'été — дом x " * 3
    expected = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        marked = f"_{word}_"
        expected.update(word)
        for n in (2, 3):
            expected.update(marked[i : i + n] for i in range(len(marked) - n + 1))
    for chunk in (1, 2, 7, 1 << 19):
        monkeypatch.setattr(language_id, "CHUNK_CHARS", chunk)
        grams, times = language_id.counted(text)
        assert len(set(grams.tolist())) == len(grams) and sorted(times.tolist()) == sorted(expected.values())
    assert len(language_id.counted("")[0]) == len(language_id.counted("1 _ ²")[0]) == 0


def test_languages_are_told_apart(spark, odd, empty):
    english, german = "the cat and the dog were in the house with that thing", "der hund und die katze waren nicht in dem haus mit einem"
    rows = [(i, f"{(english, german)[i % 2]} {i}", ("en", "de")[i % 2]) for i in range(20)]
    known = language_id.profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    told = spark.createDataFrame([(1, "The dog and the thing"), (2, "DIE KATZE UND DER HUND"), (3, "12 ² !"), (4, None)], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify_languages(told, known).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert language_id.identify_languages(odd, known).where("score between 0 and 1").count() == odd.count()
    assert language_id.identify_languages(empty, {}).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(odd, {}).collect()} == {"und"}


def test_leaks_are_found_verbatim_and_reworded(spark, odd, empty):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3))
    items = [" ".join(word() for _ in range(30)) + ". " + " ".join(word() for _ in range(6)) + "." for _ in range(8)]
    other = lambda n: " ".join(word() for _ in range(n))
    reworded = items[1].split(" ")
    reworded[4] = reworded[15] = "changed"
    texts = [f"{other(200)} {items[0].upper()} {other(90)}", f"{other(50)} {' '.join(reworded)} {other(50)}", other(300), items[2][: len(items[2]) // 2], None]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "!")], "item_id int, text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1)}
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_leaks_are_found_with_a_fifth_of_their_rarer_words_changed(spark):
    draw = random.Random(4)
    common, rare = [f"c{i}" for i in range(40)], [f"r{i}" for i in range(2000)]
    some = lambda n: [draw.choice(common if draw.random() < 0.6 else rare) for _ in range(n)]
    items = [some(40) for _ in range(40)]
    texts = []
    for item in items:
        changed = set([i for i, w in enumerate(item[:-6]) if w in rare][:8])
        texts.append(" ".join([*some(60), *("new" if i in changed else w for i, w in enumerate(item)), *some(60)]))
    benchmark = spark.createDataFrame([(i, f"{' '.join(t[:-6])}. {' '.join(t[-6:])}.") for i, t in enumerate(items)], "item_id int, text string")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(40)}


def test_fingerprints_withstand_edits(spark, odd, empty):
    texts = [" ".join(f"w{(7 * i * j + j) % 400}" for j in range(1, 80)) for i in range(1, 60)]
    lexicon = imatch.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"), 0.02, 0.9)
    prints = imatch.Fingerprints(lexicon)
    first, edited = prints.of(texts[0]), prints.of(texts[0] + " w3 w9 unseen")
    assert imatch.likeness(first, prints.of(" ".join(reversed(texts[0].split())))) == 1
    assert imatch.likeness(first, edited) > imatch.likeness(first, prints.of(texts[7]))
    assert imatch.fingerprint_texts(odd, lexicon).count() == odd.count()
    assert len(imatch.lexicon(empty)) == 0 and imatch.fingerprint_texts(empty, lexicon).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_every_row_is_followed_by_its_successor(spark, count):
    rows = dealt_by_range(spark.range(count).select((F.col("id") * F.col("id")).alias("id")), "id")
    follower = {}
    for part in rows.rdd.glom().collect():
        for a, b in zip(part, part[1:]):
            if a["_range"] == b["_range"] and not a["_guest"]:
                follower[a.id] = b.id
    ids = sorted((i * i for i in range(count)), reverse=True)
    assert follower == dict(zip(ids, [*ids[1:], *ids[:1]]))


def test_pages_survive_the_archive(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c\r\nx", None), (4, "http://d", "WARC/1.1\r\n\r\n\r\n"), (5, "u", "")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = warc.read_warc(spark, str(tmp_path / "w")).collect()
    found = {int(r.headers["warc-record-id"][10:-1]): (r.type, bytes(r.payload), r.headers.get("warc-refers-to")) for r in rows}
    assert found == {
        1: ("revisit", b"", "<urn:page:2>"), 2: ("response", "<p>é</p>".encode(), None), 3: ("revisit", b"", "<urn:page:5>"),
        4: ("response", b"WARC/1.1\r\n\r\n\r\n", None), 5: ("response", b"", None),
    }


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_lose_only_the_damaged_record(packed):
    """Bytes in the middle record are overwritten on purpose."""
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(b)}\r\n\r\n{b}\r\n\r\n".encode() for b in ("first" * 9, "second" * 9, "third" * 9)]
    parts = [gzip.compress(r) for r in records] if packed else records
    broken = parts[1].replace(b"Content-Length: 54", b"Content-Length: 99") if not packed else parts[1][:20] + b"\0\0\0\0" + parts[1][24:]
    found = list((warc.gzip_records if packed else warc.plain_records)(parts[0] + broken + parts[2]))
    assert [(r.kind, r.at, r.length) for r in found] == [("record", 0, len(parts[0])), ("gap", len(parts[0]), len(broken)), ("record", len(parts[0]) + len(broken), len(parts[2]))]
    assert found[2].payload == b"third" * 9


@pytest.mark.parametrize("packed", [False, True])
def test_a_changed_payload_is_a_gap(packed):
    """One byte of the middle record's payload is changed on purpose."""
    def record(body: bytes, changed: bytes) -> bytes:
        made = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (base64.b32encode(hashlib.sha1(body).digest()), len(body), changed)
        return gzip.compress(made) if packed else made

    parts = [record(b"first", b"first"), record(b"second", b"sEcond"), record(b"third", b"third")]
    found = list((warc.gzip_records if packed else warc.plain_records)(b"".join(parts)))
    assert [(r.kind, r.payload) for r in found] == [("record", b"first"), ("gap", None), ("record", b"third")]


def test_archive_files_are_limited_by_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://{i}", "x" * (i % 7) * 1000 + str(i)) for i in range(60)], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), str(tmp_path / "w"), file_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "w").rglob("part-*")]
    assert len(sizes) > 8 and max(sizes) <= 20_000
    rows = warc.read_warc(spark, str(tmp_path / "w")).collect()
    assert len(rows) == 60 and all({"warc-date", "warc-record-id", "warc-type", "content-length"} <= r.headers.keys() for r in rows)


def test_lattice_sums_over_all_segmentations():
    class Pieces:
        ranks = {b"a": 0, b"b": 1, b"ab": 2, b"ba": 3}

    lattice = lattice_lm.Lattice({b"a": 5, b"ab": 2}, Pieces, stop=0.3)

    def total(word: bytes) -> float:
        return sum(math.exp(s) * total(word[len(p) :]) for p, s in lattice.scores.items() if word.startswith(p)) if word else 1.0

    for word in (b"a", b"abab", b"bbaab"):
        assert math.isclose(lattice.log_probability(word), math.log(total(word)) + lattice.end)


def test_base_scores_equal_add_one_counts(odd, empty):
    rows = lattice_lm.score_texts(odd, F.coalesce(F.col("doc_id") % 3 != 2, F.lit(False)), VOCABULARY).collect()
    counts, ends = Counter(), 0
    for i, t in [*enumerate(ODD_TEXTS), (3, "a")]:
        if i % 3 != 2:
            counts.update(lattice_lm.words_of(t or ""))
            ends += 1
    counts["end"] = ends
    total = counts.total()
    assert len(rows) == len(ODD_TEXTS) + 2 and {r.train_tokens for r in rows} == {total}
    for r in rows:
        words = [*lattice_lm.words_of("the same text" if r.doc_id is None else ODD_TEXTS[r.doc_id] or ""), "end"]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    assert lattice_lm.score_texts(empty, F.lit(True), VOCABULARY).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, odd, empty):
    texts = [f"{i} " * (i % 50 + 1) for i in range(600)] + ["copy " * 9] * 80
    shards = sharding.shard_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), shards=4).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.01 * sizes.mean() and shards[shards["doc_id"] >= 600]["shard"].nunique() == 1
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in shards.groupby("shard"))
    assert sharding.shard_documents(odd, shards=8).count() == odd.count() and sharding.shard_documents(empty, shards=8).count() == 0


@pytest.mark.parametrize("large", [[], [200_000], [200_000, 90_000], [10**6, 10**5, 80_000]])
def test_shards_beside_large_groups_are_even(large):
    sizes = [*large, *sorted((i % 97 + 1 for i in range(8000)), reverse=True)]
    bytes_in = Counter()
    for size, place in zip(sizes, sharding.even_bins(sizes, 8), strict=True):
        bytes_in[place] += size
    assert set(bytes_in) == set(range(8)) and set(large) <= set(bytes_in.values())
    others = sorted(bytes_in.values())[: 8 - len(large)]
    assert others[-1] - others[0] <= 0.01 * others[-1]


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(1)
    sizes = sorted((draw.randint(1, 60) for _ in range(300)), reverse=True)
    free, expected = [], []
    for s in sizes:
        fits = [(room, i) for i, room in enumerate(free) if room >= s]
        at = min(fits)[1] if fits else len(free)
        free[at:] = free[at:] or [100]
        free[at] -= s
        expected.append(at)
    assert sharding.best_fit_decreasing(sizes, 100) == expected


def test_main_text_of_pages_with_different_marks(spark):
    model = html_text.train(html_text.labelled_pages())
    page = (
        '<head><title>t</title></head><nav><a href="/">Home</a></nav><article><h1>A  title</h1><p>One &amp; <b>two</b>.<p>Three<br>four.</p><aside>Related things</aside>'
        '<div class="ad">Buy this now.</div></article><div class="comments"><p>I liked this very much.</p></div><footer>&copy; us</footer><script>var x="</p>"</script>'
    )
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, None), (3, "v", "<p", None), (3, "v", "<p", None)], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(rows, model).orderBy("page_id").collect()] == [(1, "u", "A title\nOne & two.\nThree four.", 30), (2, None, "", 0), (3, "v", "", 0), (3, "v", "", 0)]
    held = [p for p in html_text.labelled_pages(200, seed=11) if p]
    right = sum(a == b for p in held for a, (_, b) in zip(model.decode([b for b, _ in p]), p))
    assert right > 0.95 * sum(map(len, held))


@pytest.mark.parametrize("body", ["<body><p>One.</p>", "<p>One.", "One.", "<a href='/'>One.</a>", "<head><body>One.", "</head><body>One."])
def test_pages_may_leave_out_the_end_of_their_head(body):
    head = "<html><head>\n<meta charset=utf-8><title>t</title> <style>p {}</style><noscript><img src=x>unseen</noscript>\n"
    assert [b.text for b in html_blocks.blocks(head + body)] == ["One."]


ARTICLE = "<h1>The harbour opens again</h1><p>" + "The ships came back after a long winter and people stood waiting. " * 3 + "</p><p>" + "Nobody had expected so many. " * 4 + "</p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
FOOT = "<p>&copy; The Paper. All rights reserved.</p>"


@pytest.fixture(scope="module")
def page_model():
    return html_text.train(html_text.labelled_pages())


@pytest.mark.parametrize("page", [
    f'<body class="no-sidebar"><div>{ARTICLE}</div></body>',
    f'<body><div class="post comments-open">{ARTICLE}</div></body>',
    f'<body><article class="share-enabled">{ARTICLE}</article></body>',
    f'<body><main><div class="has-ads">{ARTICLE}</div></main></body>',
    f'<body><form id="aspnetForm"><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{FOOT}</footer></form></body>',
    f'<body><div class="nv">{MENU}</div><div class="tx">{ARTICLE}</div><div class="rc"><p>I liked this very much, thank you.</p><p>Me too!</p></div><div class="ft">{FOOT}</div></body>',
    f"<body><nav>{MENU}</nav>{ARTICLE.replace('</p>', '')}<footer>{FOOT}</footer>",
])
def test_names_of_elements_do_not_hide_the_article(page_model, page):
    """Misleading, unknown and missing names, and paragraphs that are never closed."""
    text = re.sub("<[^>]+>", "\n", ARTICLE)
    assert html_text.main_text(page, page_model) == "\n".join(" ".join(line.split()) for line in text.split("\n") if line.strip())


def test_unclosed_elements_do_not_nest():
    cells = html_blocks.blocks("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul><p>g<p>h" + "<p>i" * 20_000)
    assert [b.text for b in cells][:8] == list("abcdefgh") and cells[-1].around == ("p",)


def test_decoding_takes_the_likeliest_labels(page_model):
    """Against the score of every labelling of short pages."""
    for page in [p for p in html_text.labelled_pages(60, seed=5) if 0 < len(p) < 9]:
        found = [b for b, _ in page]
        weigh = lambda i, b: sum(page_model.weights.get(f, 0) for f in html_text.features(b, i / max(1, len(found) - 1)))
        scores = [weigh(i, b) for i, b in enumerate(found)]
        total = lambda labels: sum(s for s, main in zip(scores, labels) if main) + page_model.turn * sum(a != b for a, b in zip(labels, labels[1:]))
        assert math.isclose(total(page_model.decode(found)), max(map(total, itertools.product((False, True), repeat=len(found)))), abs_tol=1e-9)


def test_hash_of_payloads_is_sha1_in_base_32(spark):
    texts = ["", "a", "é" * 99]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", warc.sha1_base32(F.col("t").cast("binary")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in texts}
