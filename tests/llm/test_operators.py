"""Each operator on small tables against a plain restatement of its rule.

All texts, addresses and numbers here are made up for the tests.
"""

import base64
import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import (
    boosting,
    exact_dedup,
    golomb,
    html_text,
    mixing,
    near_dedup,
    personal_data,
    quality,
    sharding,
    substring_dedup,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _size string"


def _rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "one two three", "ONE two three", "x" * 30_000, " ".join(word() for _ in range(30_000))]
    texts += base + [b.upper().lower() for b in base[:2]] + [base[0].replace(" ", "  \n")] * 3
    for b in base:
        for edits in (1, 2, 3, 9):
            w = b.split()
            for i in rng.sample(range(120), edits):
                w[i] = word() + "q"
            texts.append(" ".join(w))
    texts += [" ".join([word() for _ in range(20)] + base[5].split()[30:70] + [word() for _ in range(20)]) for _ in range(5)]
    texts += ["la " * 60, "ab cd " * 40]
    return [(i * 3 + 1, t, None if i % 7 == 0 else "en", [None, "a", "b", "ü"][i % 4], None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for d, t, *_ in rows:
        w = WORD.findall((t or "").translate(lower))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10


def test_near_duplicates_in_a_large_family(spark):
    """Copies of one text with more and more edits: long lists, several components."""
    rng = random.Random(1)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for n in range(400):
        w = list(base)
        for i in rng.sample(range(150), n % 14):
            w[i] = f"e{rng.randrange(40)}"
        texts.append(w)
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(146)) for w in texts]
    group = list(range(400))

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i in range(400):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: root(i) for i in range(400)}


def test_exact_duplicates_match_grouping(docs, rows):
    groups = collections.defaultdict(list)
    for d, t, *_ in rows:
        groups["".join(WORD.findall(t or ""))].append((-len(t or ""), d))
    want = {d: (min(g)[1], len(g), d == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, d in g}
    assert {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    left = exact_dedup.drop_duplicates(docs)
    assert sorted(left.columns) == sorted(docs.columns) and left.count() == len(groups)


def test_golomb_codes_come_back():
    rng = np.random.default_rng(0)
    for values in ([], [0], [5], [0, 1, 2], rng.integers(0, 1 << 48, 3000), rng.integers(0, 4000, 3000)):
        values = np.unique(np.array(values, np.int64))
        assert (golomb.decode(golomb.encode(values), len(values)) == values).all()


def test_a_common_passage_travels_once_per_pack():
    passage = " ".join(f"w{i}" for i in range(13))
    piece = pa.record_batch({"doc": pa.array([7, 3, 9]), "text": [passage] * 3})
    _, keys, _, docs = substring_dedup._windows(piece)
    names, _, first, _ = substring_dedup._first_documents(keys, docs)
    sent = list(substring_dedup._parcels(0, 4, names, checks=np.zeros(1, np.int32), docs=first))
    assert [b.column("docs").to_pylist() for b in sent] == [[[3]]]


def test_windows_with_equal_keys_but_other_words_are_told_apart():
    sent = pa.table({"pack": [1, 2, 3], "keys": [[5], [5], [5]], "checks": [[8], [9], [8]], "docs": [[10], [20], [30]]})
    assert substring_dedup._in_earlier_documents(sent).to_pylist() == [{"pack": 3, "keys": [5]}]


@pytest.mark.parametrize("piece", [substring_dedup.PIECE_BYTES, 2_000])
def test_repeats_match_all_windows(docs, rows, piece, monkeypatch):
    """Also where each pack holds only a few documents, so that most repeats lie in other packs."""
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", piece)
    words = {d: WORD.findall(t or "") for d, t, *_ in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][i:i + 13]), d)
    want = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        want[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()} == want


def test_quality_counts_match_the_rules(spark, docs, rows):
    labels = spark.createDataFrame([(d, 0 if i % 3 else 1) for i, (d, *_) in enumerate(rows)] + [(2, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    for d, t, *_ in rows:
        t = t or ""
        w = WORD.findall(t)
        runs = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = got[d]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert quality.keep_good(docs, model).count() == sum(r.kept for r in got.values())


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] < 0.7) ^ (rng.random(4000) < 0.05)).astype(float)
    model = boosting.fit(x[:3000], y[:3000], np.array([1, -1, 0]))
    assert ((boosting.score(model, x[3000:]) > 0.5) == (y[3000:] > 0.5)).mean() > 0.92
    line = np.full((50, 3), 0.5)
    line[:, 0] = np.linspace(0, 1, 50)
    assert (np.diff(boosting.score(model, line)) >= -1e-9).all()


def test_mix_meets_its_targets(docs, rows):
    sizes = {d: len(WORD.findall(t or "")) for d, t, *_ in rows}
    mix = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    by_source = collections.defaultdict(lambda: [0, 0, 0.0])
    for d, _, _, source, *_ in rows:
        r = mix[d]
        assert r["size"] == sizes[d] and 0 <= r.taken <= 3 * sizes[d]
        by_source[source][0] += r.taken
        by_source[source][1] += sizes[d]
        by_source[source][2] = r.target
    assert sum(t for _, _, t in by_source.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken - target) <= 2 * mixing.BLOCK_WORDS and target <= 3 * size + 1e-6 for taken, size, target in by_source.values())
    words = collections.Counter()
    for r in mixing.apply_mix(docs, mixing.mix_sources(docs)).collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert all(words[d] == r.taken for d, r in mix.items())


def test_mix_meets_its_targets_over_many_shards(spark, monkeypatch):
    """Small sources of short texts, with about one document in each shard, next to a large one."""
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2_000)
    texts = [("large", 400)] * 150 + [("short", 9)] * 30 + [("medium", 40)] * 30
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(texts)], "doc_id long, text string, source string")
    taken, target = collections.Counter(), {}
    for r in mixing.mix_sources(docs).collect():
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target["short"] == 3 * 30 * 9
    assert taken == {s: round(t) for s, t in target.items()}


def test_apportionment_goes_by_highest_quotients():
    rng = random.Random(0)
    for _ in range(200):
        votes, seats = [rng.random() * 50 for _ in range(6)], rng.randrange(60)
        order = sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats))
        assert mixing.apportion(votes, seats, [seats] * 6) == [sum(i == j for _, i in order[:seats]) for j in range(6)]
    assert mixing.apportion([5, 5], 10, [2, 3]) == [2, 3]
    assert mixing.apportion([0, 0], 3, [9, 9]) == [0, 0]


def test_shards_are_even_and_gapless(docs, rows):
    got = {r.doc_id: r for r in sharding.assign_shards(docs, 4).collect()}
    shards, slots = collections.Counter(), collections.defaultdict(list)
    for d, t, *_ in rows:
        raw = (t or "").encode()
        assert (got[d]["size"], got[d].text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        shards[got[d].shard] += len(raw) + 8
        slots[got[d].shard].append(got[d].slot)
    largest = max(got[d]["size"] for d in got)
    assert all(abs(s - sum(shards.values()) / 4) <= largest for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archives_return_every_page(spark):
    pages = [(1, "http://a.example/ü?x=1\r\n", "<p>ü</p>" * 900), (2, None, None), (3, "u", ""), (4, "u", "same"), (9, "v", "same"),
             (7, "w", "same"), (5, "x", "line\r\n\r\nline")]
    packages = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), package_bytes=200)
    got = {r.key: r for r in warc.read_archives(packages).collect()}
    assert packages.count() > 2 and len(got) == len(pages)
    largest = {}
    for k, _, h in pages:
        largest[h or ""] = max(k, largest.get(h or "", 0))
    for k, _, h in pages:
        raw, chosen, r = (h or "").encode(), largest[h or ""], got[k]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if k == chosen else ("revisit", chosen))
        assert r.payload == (raw if k == chosen else None)


def test_known_forms_match_their_expressions():
    forms = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
             r"\+[0-9][\x20().0-9-]+[0-9]"]
    fits = [lambda v: True, lambda v: all(int(p) <= 255 for p in v.split(".")),
            lambda v: 16 <= len(d := re.sub(r"\D", "", v)) <= 19 and personal_data.passes_luhn(d),
            lambda v: 8 <= len(re.sub(r"\D", "", v)) <= 15]
    rng = random.Random(1)
    bits = ["1", "25", "300", "0007", ".", "@", "a", "b.c", "+", "-", " ", "(", "4111 1111 1111 1111", "x@y.z", "%", "é"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(30))
        want = [(k, *m.span()) for k, f in enumerate(forms) for m in re.finditer(f, text) if fits[k](m[0])]
        assert personal_data.find_known(text) == want
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_context_finds_numbers_without_a_known_form(spark):
    texts = [f"you can reach me on +1 (201) 555-01{i:02d} today" for i in range(20)]
    texts += ["you can reach me on 0201-555-0199 today", "the part has number 0201-555-0123 on it", None, ""]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.seed) for s in r.spans] for r in found}
    assert spans[20] == [(3, "0201-555-0199", False)] and spans[21] == spans[22] == spans[23] == []
    assert all(len(spans[i]) == 1 and spans[i][0][2] for i in range(20))


def test_context_finds_whole_identifiers_of_each_kind(spark):
    """All numbers and addresses are made up."""
    numbers = ["020 7946 0958", "(201) 555-0199", "201 555 0198", "0 (201) 555-0197", "0201-555-0199", "0044 20 7946 0958", "555-0123"]
    addresses = ["jane.doe(at)example.com", "jane@localhost", "jane [at] mail [dot] example", "jürgen@bücher.example"]
    texts = [f"you can reach me on +1 (201) 555-01{i:02d} today" for i in range(60)]
    texts += [f"please write to user{i}@example.com today" for i in range(60)]
    known = len(texts)
    texts += [f"you can reach me on {n} today" for n in numbers] + [f"please write to {a}, thanks" for a in addresses]
    texts += ["you can reach me on jane@intranet today", "please write to 0201-555-0177 today", "we sold 020 7946 0958 1 of them"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if not s.seed] for r in found}
    want = [[(3, n)] for n in numbers] + [[(0, a)] for a in addresses] + [[], [], []]
    assert [spans[i] for i in range(known, len(texts))] == want


def test_context_follows_long_chains(spark):
    """Each pattern is only trusted once the one before it has vouched for three of its values.  All numbers are made up."""
    link = lambda i: [f"0201-555-{1000 + 3 * i + j}" for j in range(3)]
    seeds = [f"+1 (201) 555-01{j:02d}" for j in range(15)]
    texts = [f"person{i} has {v} today" for i in range(6) for v in seeds + (link(i) if i else []) + link(i + 1)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    values = {texts[r.doc_id][s.start:s.end] for r in found for s in r.spans if not s.seed}
    assert values == {v for i in range(1, 7) for v in link(i)}


def test_identifiers_end_where_known_values_and_other_numbers_start():
    """All numbers and addresses are made up."""
    cases = {"0201-555-0199 12 people": ["0201-555-0199"], "(in 2019) 30000 people": ["30000"], "(555-0199)": ["555-0199"],
             "55501 10.1.2.3 x": ["55501"], "020 7946 0958 30k": ["020 7946 0958"], "AB12 12AB-3456 x": ["12AB-3456"],
             "1111 2222 3333 4444 5555 6666": ["1111 2222 3333 4444", "5555 6666"], "12345(at)example": ["12345(at)example"]}
    for text, want in cases.items():
        assert [s["value"] for s in personal_data._spans(text) if not s["seed"]] == want, text


def test_main_text_of_unseen_layouts(spark):
    body = ["<h1>A  title</h1>", "<p>First &amp; <b>bold</b> words of the story, told at length.", "<p>Then more of it<br>follows here."]
    want = "A title First & bold words of the story, told at length. Then more of it follows here."
    shells = ['<nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav><article>{}</article><footer>&copy; me</footer>',
              '<div class="menu"><a href="/">Home</a></div><div id="main-content">{}</div><div class="sidebar"><p>Related</p></div>',
              '<header><p>My site</p></header><main>{}</main><section class="comments"><p>I agree with every word</p></section>']
    pages = [(i, "<html><head><title>t</title><script>'</p>'</script></head><body>" + s.format("".join(body))) for i, s in enumerate(shells)]
    df = spark.createDataFrame([*pages, (8, None), (9, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(df, html_text.train(df)).collect()}
    assert got == {0: want, 1: want, 2: want, 8: "", 9: ""}


@pytest.mark.parametrize("inside, left", [
    ('<svg class="logo"/>', ""), ('<svg/><p>one</p><svg><path d="M0"/></svg>', "one"), ("<select><option>", ""), ("<noscript>", ""), ("<template>", ""),
    ("<select><p>one</p><select><option>gone</select>", "one"), ("<noscript><p>one</p><noscript>gone</noscript>", "one"),
    ("<svg><title/><g>gone<svg>gone</svg>gone</g></svg>", ""), ("<noscript><iframe src=x>gone</noscript>", ""),
    ("<template><p>gone</p></template><SELECT a='>'><option>gone</SELECT >", ""), ("<script>'<svg>'</script><!-- <select> -->", ""),
    ("<title>gone</title><style>gone</style><textarea><svg></textarea><iframe>gone</iframe>", "")])
def test_hidden_elements_end_where_they_close(inside, left):
    found = list(html_text.blocks(f"<header>{inside}</header><article><p>The story.</p></article>"))
    assert [text for _, text, _ in found] == [*left.split(), "The story."]
    assert found[-1][0] == ("article", "p")


def test_unclosed_scripts_hide_the_rest():
    assert [text for _, text, _ in html_text.blocks("<p>one</p><script>let a = '<p>two</p>'")] == ["one"]


def test_labeller_on_held_out_pages():
    words = [f"word{i}" for i in range(500)]
    make = lambda n, seed: zip(*((html_text._vectors(f), y) for f, y in html_text.compose_pages(words, n, seed)))
    model = html_text.lstm.fit(*map(list, make(500, 1)))
    x, y = make(100, 2)
    right = [(html_text.lstm.predict(model, *html_text.lstm.pad([a]))[:, 0] > 0) == (b > 0) for a, b in zip(x, y)]
    assert np.concatenate(right).mean() > 0.97


def test_empty_tables(spark, empty):
    for operator in (near_dedup.near_duplicates, near_dedup.drop_near_duplicates, exact_dedup.exact_duplicates, exact_dedup.drop_duplicates,
                     substring_dedup.remove_repeats, mixing.mix_sources, sharding.assign_shards, personal_data.find_personal_data):
        assert operator(empty).count() == 0, operator.__name__
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(empty, quality.train(empty, labels)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).count() == 0
    assert html_text.extract_text(pages, html_text.train(pages)).count() == 0
