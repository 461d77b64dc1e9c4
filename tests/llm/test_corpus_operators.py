"""Corpus operators on small tables that the tests build, against brute force and round trips."""

from __future__ import annotations

import hashlib
import io
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casement.llm.chat import ASSISTANT, SYSTEM, USER, format_chats, repair
from casement.llm.components import connected_components
from casement.llm.decontamination import MASKS, OVERLAP_WORDS, benchmark_overlaps, without_benchmark
from casement.llm.language import fit_windows, language_of, train_language_model
from casement.llm.mixing import MixPlan, deal_blocks, mix_sources, mixed_rows
from casement.llm.pages import extract_text, main_text
from casement.llm.personal_data import personal_data, span_text
from casement.llm.quality import rate_quality
from casement.llm.sharding import shard_documents
from casement.llm.similar_documents import similar_documents
from casement.llm.warc import ArchiveError, dictionary_frame, parse_record, read_archives, read_frames, record_bytes, write_archives

WORDS = [a + b for a in "ba be bi bo bu da de di do du la le li lo lu".split() for b in "n r s t m k".split()]


def made_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, a passage in many texts, nulls, blanks and repeated rows."""
    rng = random.Random(4)
    texts = [made_text(rng, rng.choice([1, 3, 5, 20, 80, 200])) for _ in range(60)]
    long = made_text(rng, 150)
    for _ in range(25):
        words = long.split()
        for _ in range(rng.choice([1, 2, 4, 8])):
            words[rng.randrange(150)] = rng.choice(WORDS)
        texts.append(" ".join(words))
    passage = made_text(rng, 60)
    texts += [f"{made_text(rng, 40)} {passage}" for _ in range(10)] + [long, long, long.upper(), "", " \n\t", None, None, "12 - 34", "x" * 30_000]
    out = [(i, t, f"s{i % 4}" if i % 9 else None, "keep") for i, t in enumerate(texts)]
    return out + [out[3], out[70], (None, texts[5], "s1", "keep"), (None, None, None, "keep")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string").repartition(5).persist()
    yield made
    made.unpersist(True)


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_similar_documents_match_brute_force(docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = words_of(text.lower() if text else text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    least = {}
    for g, (i, *_) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = similar_documents(docs, fragment_bytes=4_000)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {k: 1 if k < 50 else 100 for k in [*range(1, 41), *range(100, 130)]}


def test_two_changed_words_leave_a_seed():
    for changed in itertools.combinations(range(OVERLAP_WORDS), 2):
        places = ((m, s) for m in MASKS for s in range(OVERLAP_WORDS - len(m) + 1))
        assert any(all(c == "0" or s + k not in changed for k, c in enumerate(m)) for m, s in places)


def test_benchmark_overlaps_survive_substitutions(spark):
    rng = random.Random(1)
    items = [(k, made_text(rng, 20)) for k in range(6)] + [(9, None), (10, "too short")]
    changed = items[2][1].split()
    changed[4], changed[9] = "other", "words"
    texts = [
        (1, f"{made_text(rng, 30)} {items[0][1].upper()}, {made_text(rng, 5)}"),
        (2, " ".join(changed[:13])), (3, made_text(rng, 300)), (4, " ".join(items[3][1].split()[:9] + made_text(rng, 30).split())), (5, None), (6, ""),
        (None, items[4][1]), (1, made_text(rng, 30)), (1, f"again {items[0][1]}"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 0), (2, 2), (None, 4)}
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [1, 3, 4, 5, 6]
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    rng = random.Random(7)
    items = {n: [f"item{n}x{k}" for k in range(n)] for n in (1, 3, 5, 7, 8, 10, 12)}
    texts, want = [], set()
    for n, words in items.items():
        for changes in range(n * 20 // 100 + 2):
            for places in rng.sample(list(itertools.combinations(range(n), changes)), min(10, len(list(itertools.combinations(range(n), changes))))):
                changed = [rng.choice(WORDS) if k in places else w for k, w in enumerate(words)]
                if changes * 100 <= n * 20:
                    want.add((len(texts), n, n - changes))
                texts.append((len(texts), f"{made_text(rng, 5)} {' '.join(changed)} {made_text(rng, 5)}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()] + [(99, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.matched) for r in benchmark_overlaps(docs, benchmark).collect()} == want
    # everyday phrases remove nothing
    assert without_benchmark(docs, benchmark).count() == len(texts) - len({d for d, n, _ in want if n >= 5})


def test_mix_reaches_its_targets_and_repeats_itself(docs, rows):
    found = mix_sources(docs).select("source", "doc_id", "mix.*").collect()
    assert len(found) == len(rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.taken <= 2 * r.size and sum(d.words for d in r.draws) == r.taken
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(size.values()) == sum(len(words_of(r[1])) for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 2 and target[s] <= 2 * size[s] + 1e-6 for s in target)
    again = mix_sources(docs.repartition(3)).select("source", "doc_id", "mix.*").collect()
    assert Counter(map(str, found)) == Counter(map(str, again))
    assert mixed_rows(mix_sources(docs)).count() == sum(len(r.draws) for r in found)


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([100, 7, 0, 33])
    dealt = deal_blocks(quotas, 6, seed=3)
    assert (dealt.sum(axis=1) == quotas).all() and dealt.min() >= 0
    assert dealt.sum(axis=0).max() - dealt.sum(axis=0).min() <= 2


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    found = shard_documents(docs, shards=4).collect()
    assert len(found) == len(rows)
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        places[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert max(sizes.values()) - min(sizes[k] for k in range(4)) <= 2 * 30_001


def test_shards_divide_a_large_group_of_equal_texts(spark):
    rng = random.Random(6)
    texts = [made_text(rng, 40) for _ in range(4_000)]
    common, few = made_text(rng, 40), made_text(rng, 40)
    texts += [common] * 2_000 + [few] * 3
    found = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += len(r.text) + 1
        slots[r.shard].append(r.slot)
    mean = sum(sizes.values()) / 16
    assert len(found) == len(texts) and len(sizes) == 16
    assert all(abs(n - mean) <= 0.02 * mean for n in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.text == few}) == 1


def test_personal_data_spans(spark):
    # invented contact details; the card number is a well-known test number
    text = "é mail a.b@c.example.org, x@y 4111 1111-1111 1111 and 4111111111111112 at 10.0.0.255 or 10.0.0.256 call +1 (555) 010-9999 +12"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 20_000 + "@" * 50), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r.b for r in personal_data(docs).select("doc_id", span_text(F.col("base")).alias("b")).collect()}
    spans = [s.split(":") for s in found[1].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert found[2] == found[3] == found[None] == ""


def test_many_matches_in_one_text(spark):
    rng = random.Random(9)
    parts = [".".join(str(rng.randrange(300)) for _ in range(4)) if rng.random() < 0.7 else f"{rng.choice(WORDS)}@{rng.choice(WORDS)}.org" for _ in range(20_000)]
    text = " é ".join(parts)  # invented addresses
    found = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    assert [(s.start, s.end) for s in found.base if s.kind == "email"] == mails
    assert [(s.start, s.end) for s in found.base if s.kind == "ip"] == ips


def test_numbers_beside_other_numbers_are_found(spark):
    # invented phone numbers; the card numbers are well-known test numbers
    alone = [f"call +1 (555) 010-{k} now" for k in range(1000, 1030)] + ["paid by 4111111111111111 today"] * 30
    pairs = {100: ("+1 (555) 010-9999", "190.137.223.20"), 101: ("4111111111111111", "5555555555554444"), 102: ("+1 (555) 010-9999", "4111111111111111")}
    texts = {**dict(enumerate(alone)), **{k: f"é see {a} {b} there" for k, (a, b) in pairs.items()}}
    found = personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    spans = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.base + r.learned} for r in found}
    assert all(spans[k] == set(pair) for k, pair in pairs.items())
    assert all(not r.learned for r in found if r.doc_id < 100)


def test_labelers_teach_names(spark):
    # invented people and sentences
    people = [f"we met mr {a} {b} there" for a in ("John", "Mary", "Peter", "Laura") for b in ("Bexley", "Tomsin", "Harrow")] * 5
    others = [f"we saw the {a} {b} there" for a in ("United", "Great", "National") for b in ("Harbour", "Gardens", "Museum")] * 5
    docs = spark.createDataFrame(list(enumerate(people + others)), "doc_id long, text string")
    found = personal_data(docs).select("doc_id", F.size("learned").alias("n")).collect()
    assert sum(r.n for r in found if r.doc_id < len(people)) >= 0.9 * len(people)
    assert sum(r.n for r in found if r.doc_id >= len(people)) == 0


def test_language_model_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"xx": "tion the ing and of er".split(), "yy": "ção não uma que é os".split()}
    make = lambda k, n: " ".join(rng.choice(parts[k]) + rng.choice(WORDS)[:2] for _ in range(n))
    known = [(make(k, rng.randrange(3, 80)), k) for k in parts for _ in range(150)] + [(None, "xx"), ("text", None)]
    model = train_language_model(spark.createDataFrame(known, "text string, lang string"))
    tests = [(k, make(k, rng.randrange(5, 300))) for k in parts for _ in range(50)] + [("und", None), ("und", "12 - 34!"), ("und", "")]
    found = spark.createDataFrame(tests, "want string, text string").select("want", language_of(model, F.col("text")).alias("l")).collect()
    assert sum(r.want == r.l.lang_pred for r in found) >= len(found) - 2
    assert all(0 <= r.l.score <= 1 and (r.want == "und") == (r.l.lang_pred == "und") for r in found)
    assert train_language_model(spark.createDataFrame([], "text string, lang string")) is None


def test_language_sample_has_equal_texts_once(spark, monkeypatch):
    taken = []
    monkeypatch.setattr("casement.llm.language.fit_windows", lambda texts, labels: taken.extend(zip(texts, labels)))
    rows = [(f"text {k}", "xx") for k in range(20)] + [("the same again", "xx")] * 200 + [("the same again", "yy")] * 3
    train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert len(taken) == len(set(taken)) == 22


def test_quality_counts_and_verdict(spark, docs):
    rng = random.Random(3)
    good = [(k, made_text(rng, 60), 1) for k in range(300)]
    junk = [(300 + k, " ### ".join(made_text(rng, 60).split()), 0) for k in range(20)]
    text = " a b\n a b\nx y z x y z x y z x y z\n\n#é"
    table = spark.createDataFrame([*good, *junk, (900, text, None), (901, None, 1)], "doc_id long, text string, quality int")
    found = {r.doc_id: r for r in rate_quality(table.drop("quality"), table.drop("text"), good_lost=0.01).collect()}
    assert tuple(found[900])[1:6] == (17, 18, 1, 1, 12)
    assert found[900].base_failed and found[901].base_failed and not found[901].kept
    assert sum(found[k].kept for k in range(300)) >= 296 and not any(found[300 + k].kept for k in range(20))
    assert rate_quality(docs, table.limit(0).drop("text")).count() == docs.count()


def test_archives_round_trip(spark):
    big = "<p>" + "page " * 400
    pages = [(1, "http://a/\n", big), (2, None, big), (3, "http://c/é", "short"), (4, "http://d/", "short"), (5, "x", None), (None, "y", big), (2, None, big)]
    stored = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = read_archives(stored).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == Counter(
        {(1, "revisit", 2): 1, (2, "response", None): 2, (3, "response", None): 1, (4, "response", None): 1, (5, "response", None): 1, (None, "revisit", 2): 1}
    )
    by_id = {r.page_id: r for r in found}
    assert all(by_id[i].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() and by_id[i].payload_bytes == len((h or "").encode()) for i, _, h in pages)


def test_broken_archives_are_refused():
    import zstandard

    record = record_bytes(1, "u", b"payload")
    good = dictionary_frame(b"") + zstandard.ZstdCompressor().compress(record)
    assert [parse_record(r)["payload"] for r in read_frames(io.BytesIO(good))] == [b"payload"]
    for broken in (good[8:], good[:-3], b"", good + b"\x00" * 9):  # made-up damage
        with pytest.raises(ArchiveError):
            list(read_frames(io.BytesIO(broken)))
    for broken in (record.replace(b"payload\r\n\r\n", b"payl0ad\r\n\r\n"), record[:-6], record.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ArchiveError):
            parse_record(broken)


def all_repairs(roles):
    """Least cost over all ways to read roles, by exhaustive search."""
    from casement.llm.chat import END_COST, START, STEP_COST, role_number

    best = {START: 0}
    for role in roles:
        nxt = {}
        for state, cost in best.items():
            for new in range(4):
                price = cost + int(STEP_COST[role_number(role), state, new])
                nxt[new] = min(nxt.get(new, 1 << 40), price)
        best = nxt
    return min(c + int(END_COST[s]) for s, c in best.items())


def test_role_repair_is_legal_and_cheapest():
    rng = random.Random(8)
    for _ in range(300):
        roles = [rng.choice(["system", "user", "assistant", None, "tool"]) for _ in range(rng.randrange(1, 7))]
        messages, cost = repair(roles, ["t"] * len(roles))
        read = [m[0] for m in messages]
        body = read[1:] if read[0] == SYSTEM else read
        assert body and body == [USER, ASSISTANT] * (len(body) // 2)
        assert sum(m[1].count("t") for m in messages) == len(roles)
        assert cost == all_repairs(roles)


def test_conversations_are_one_row_each(spark):
    # invented turns; roles go wrong now and then, and turn numbers can be timestamps
    rng = random.Random(5)
    numbers = {1: range(1_200), 3: range(506, 518), 4: range(1_700_000_000, 1_700_090_000, 9_000)}
    turns = [(c, k, rng.choice(["user", "assistant", None]), f"t{k}") for c, ks in numbers.items() for k in ks]
    odd = [(2, 0, "user", "hi"), (2, 0, "user", "hi"), (None, 0, "user", "alone"), (None, 1, "user", "alone"), (2, None, None, None)]
    table = spark.createDataFrame(turns + odd, "conv_id long, turn long, role string, text string").withColumn("chat", F.lit("x"))
    found = format_chats(table, part_turns=100).collect()
    assert Counter(r.conv_id for r in found) == {1: 1, 2: 1, 3: 1, 4: 1, None: 2}
    for row in found:
        said = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", row.rendered, re.S)
        assert [r for r, _ in said] == ["user", "assistant"] * (len(said) // 2) and len(said) == row.messages
        assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in said) == row.rendered
        if row.conv_id in numbers:
            own = [t for t in turns if t[0] == row.conv_id]
            assert row.cost == repair([t[2] for t in own], [t[3] for t in own])[1] and row.turns == len(own)
            assert re.findall(r"t\d+", row.rendered) == [t[3] for t in own]
    assert format_chats(table.limit(0)).count() == 0


def test_page_text(spark):
    page = (
        '<head><title>T</title></head><header>Site</header><div class="cookie-notice">We <div>use</div> cookies</div><h1>Title</h1>'
        "<p>Some <b>bold</b>ed text&nbsp;that is long &lt;enough&gt;.<script>var a = '</p>';</script><p class=ad>Buy<p>More."
        '<aside>links</aside><form>Name</form><div id="comments"><p>First!</div><footer>c</footer>'
    )
    assert main_text(page) == "Title Some bolded text that is long <enough>. More."
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>a</nav>"), (4, "a < b"), (5, '<p title="x>y'), (6, "<div class=ad>open")], "i int, html string")
    assert {r.i: r.t for r in odd.select("i", extract_text(F.col("html")).alias("t")).collect()} | {5: ""} == {1: "", 2: "", 3: "", 4: "a < b", 5: "", 6: "open"}


def test_page_wrappers_are_not_dropped():
    story = "<p>" + "The river rose again over night. " * 5 + "</p>"
    text = " ".join(["The river rose again over night."] * 5)
    advert = '<div class="ad">Buy boats now.</div>'
    for page in (
        f'<div class="content has-sidebar"><article>{story}{advert}</article></div>',
        f'<div id="page" class="with-header"><nav>Menu</nav>{advert}{story}</div>',
        f'<form id="all"><header>Site</header>{story}{advert}</form><footer>{"Terms apply. " * 40}</footer>',
    ):
        assert main_text(page) == text
    assert main_text(f'<header class="top"><h1 class="page-header">Flood</h1></header>{story}{advert}') == f"Flood {text}"


def test_page_story_beside_teaser_articles():
    story = "The river rose again over night. " * 15
    teasers = "".join(f'<article><h2><a href="/{k}">Other news {k}</a></h2></article>' for k in range(4))
    advert = '<div class="ad">Buy boats now.</div>'
    assert main_text(f"<div><p>{story}</p></div>{advert * 3}{teasers}") == story.strip()
    assert main_text(f"{advert}<article><h1>Flood</h1></article>") == "Flood"
    assert main_text(f"<div><p>Short note.</p></div><article><p>{story}</p></article>") == story.strip()


def test_page_headline_before_skipped_parts():
    story = "The river rose again over night. " * 5
    skipped = '<div class="share">Send</div><div class="ad">Buy boats now.</div><form>Name</form>'
    parts = f"<h1>Flood</h1>{skipped}<p>{story}</p>{skipped}<p>More soon.</p>"
    links = "".join(f'<p><a href="/{k}">Other news {k}</a></p>' for k in range(3))
    assert main_text(f"<article>{parts}</article>") == main_text(parts) == f"Flood {story}More soon."
    assert main_text(f"{parts}{links}<p>All rights reserved.</p>") == f"Flood {story}More soon."


def test_page_names_that_only_hint(spark):
    story = "<p>" + "The river rose again over night. " * 5 + "</p>"
    for part in (
        '<h2 class="section-header">Rise</h2>', '<p data-id="promo">Rise</p>', '<p id="share-price">Rise</p>',
        '<section class="related-work">Rise</section>', "<math><mi>Rise</mi></math>", "<object>Rise</object>", '<p><a href="/r">Rise</a></p>',
    ):
        assert main_text(f"<article>{story}{part}{story}</article>").count("Rise") == 1, part
    for part in ('<div class="share-links">Rise</div>', '<div class="cookie-notice">Rise</div>', '<div class="related-work"><a href="/r">Rise</a></div>'):
        assert "Rise" not in main_text(f"<article>{story}{part}{story}</article>"), part


def test_windows_drop_lists_of_links_inside_an_article():
    story = "The river rose again over night. " * 5
    links = "".join(f'<li><a href="/{k}">Other news {k}</a></li>' for k in range(4))
    assert main_text(f"<article><p>{story}</p><ul>{links}</ul><p>More soon.</p></article>") == f"{story}More soon."


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (similar_documents(empty), mix_sources(empty), shard_documents(empty), personal_data(empty), rate_quality(empty, labels), read_archives(write_archives(pages))):
        assert found.count() == 0
