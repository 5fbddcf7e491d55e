"""Page extraction, packing and chat formatting: exact results and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import chat, html, packing
from ledgerlens.llm.jobs import tokenizer_json

# Invented page with the usual parts around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h2>Site name</h2><p>Our motto, always true.</p></header><nav><ul><li><a href=1>Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everybody does, to make this page better for you.</p></div>
<article><h1>A  title &amp; more</h1><p>First <b>bold,
text</b> with a <a href=2>link</a>&nbsp;inside it. It goes on for a while, and then ends.<p>Short.
<form><label>Your name, please</label><input></form><ul><li>One point, made well.</li><li>Another &lt;point&gt;.</li></ul>
<p>Last<br>paragraph, which is again a little longer than the others, so that it counts.</p></article>
<aside><p>Something else entirely, in the sidebar.</p></aside>
<section id="comments"><article><p>I liked this very much, thank you. Great article, will read again!</p></article></section>
<footer><p>&copy; Nobody, no rights, no wrongs.</p></footer></body>"""


def test_article_without_the_parts_around_it(spark):
    expected = [
        "A title & more",
        "First bold, text with a link inside it. It goes on for a while, and then ends.",
        "Short.",
        "One point, made well.",
        "Another <point>.",
        "Last paragraph, which is again a little longer than the others, so that it counts.",
    ]
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>plain text, no frame</p>"), (5, "<![x[<!--")]
    found = {r["page_id"]: r for r in html.extract_main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, html string, text string")).collect()}
    assert found[1]["text"] == "\n\n".join(expected) and found[1]["n_chars"] == len("\n\n".join(expected))
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", "plain text, no frame"]


def test_unmarked_prose_is_told_from_menus():
    prose = "".join(f"<p>Sentence number {i}, which has some length, some commas, and an end.</p>" for i in range(6))
    page = f"<body><div><a href=1>Start</a> <a href=2>Offers</a></div><div class='story'>{prose}<p>Short.</p></div><div><span>Copyright</span></div></body>"
    assert html.main_text(page).count("\n\n") == 6 and "Offers" not in html.main_text(page) and "Copyright" not in html.main_text(page)


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class='story'>{}</div><div><ul><li>Imprint</li></ul></div>", "<table><tr><td>{}</td></tr></table>"])
def test_short_parts_of_long_prose_stay(frame):
    prose = "<p>" + "Some words of a sentence, and a few more of them. " * 8 + "</p>"
    parts = {
        "<ul>{}</ul>": ["<li>A point of the list, with about sixty characters in it</li>"] * 4 + ["<li>Outer<ol><li>Inner</li></ol></li>"],
        "<table>{}</table>": ["<tr><th>Year<td>1999</tr>", "<tr><th>Place<td><a href=1>Here</a></tr>"],
        "<dl>{}</dl>": ["<dt>Term<dd>Meaning"],
        "<blockquote>{}</blockquote>": ["<p>Quoted</p>"],
    }
    links = "<ul><li><a href=1>Next story</a></li><li><a href=2>Other story</a></li></ul>"
    inner = prose * 6 + "".join(part.format("".join(rows)) for part, rows in parts.items()) + prose * 6 + f"<div>{links}</div>"
    found = html.main_text("<body>" + frame.format(inner) + "</body>").split("\n\n")
    short = ["A point of the list, with about sixty characters in it"] * 4 + ["Outer", "Inner", "Year", "1999", "Place", "Here", "Term", "Meaning", "Quoted"]
    assert found[6:-6] == short and len(found) == 12 + len(short)


@pytest.mark.parametrize(
    "frame",
    [
        "<div class='site has-sidebar'>{}</div>",
        "<div class='no-comments'>{}</div>",
        "<div class='wrap social'><div id='promo'>{}</div></div><p>Imprint</p>",
        "<form action='/page.aspx'>{}</form>",
        "<article><a href=1>Next story</a></article><div class='text'>{}</div><article><h3>Other story</h3><p>Soon.</p></article>",
    ],
)
def test_wrappers_and_teasers_do_not_hide_the_prose(frame):
    prose = [f"Paragraph {i} tells something, at some length, about the subject. " * 4 for i in range(8)]
    foreign = "<nav><a href=1>Home</a></nav><div class='sidebar'><p>Something else, beside it.</p></div>"
    readers = "<div class='comments'>" + "<p>I have a long opinion on this, and here it is.</p>" * 80 + "</div>"
    page = frame.format(foreign + "".join(f"<p>{p}</p>" for p in prose) + readers)
    assert html.main_text(f"<body>{page}<footer>Nobody</footer></body>") == "\n\n".join(p.strip() for p in prose)


@pytest.mark.parametrize("tags", ["<div>", "<div>word ", "<h1>word ", "<b>word", "<div class=a><b></i></section>", "<ul><li>word"])
def test_time_grows_with_the_page_however_deep_it_is(tags):
    def seconds(count: int) -> float:
        start = time.process_time()
        html.main_text(tags * count)
        return time.process_time() - start

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.02)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<b", ">", "<![", "]]>", "<!--", "-->", "</", "&amp", "<script>", "text ", "<a href='", '"', "<td>", "</div>"])).map("".join))
def test_any_markup_can_be_read(text):
    html.main_text(text)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_plan_places_every_token_once(histogram):
    room, pieces = Counter(), Counter()
    used: dict[int, set[int]] = {}
    for p in packing.plan(histogram, 64, least_cut=4):
        for k in range(p.last - p.first):
            cells = set(range(p.offset, p.offset + p.length))
            own = used.setdefault(p.sequence + k, set())
            assert not own & cells and p.offset + p.length <= 64
            own |= cells
            for token in range(p.skip, p.skip + p.length):
                pieces[p.size, p.first + k, token] += 1
    assert all(cells == set(range(len(cells))) for cells in used.values())
    assert pieces == Counter((size, rank, t) for size, n in histogram.items() for rank in range(n) for t in range(size))
    total = sum(size * n for size, n in histogram.items())
    assert len(used) * 64 - total <= 64 + 4 * len(used)


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_json()


def test_parts_of_words_encode_like_the_whole_text(definition):
    whole, encoder, made = Tokenizer.from_str(definition), packing.Encoder(definition, "<u4"), random.Random(2)
    pool = [*"aB zZ'ßÅ ²٣_-—…!?.,\t\n\x0b\x1c\x85\xa0ΣσİŁ漢<|>01’\U0001f600́‍\x00", "<|endoftext|>", "'s", "'LL", ", ", ". "]
    for _ in range(3000):
        text = "".join(made.choices(pool, k=made.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_other_tokenizers_get_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        other = file.read()
    text = "Two  words, don't\n\nand 12 More."
    found = np.frombuffer(packing.Encoder(other, "<u4").encode(text), "<u4")
    assert found.tolist() == Tokenizer.from_str(other).encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_document_once(spark, definition):
    made = random.Random(4)
    texts = [" ".join(made.choices(["sea", "Tree,", "stone", "über"], k=made.choice([1, 5, 90, 700]))) for _ in range(60)] + [None, "", texts_end := "one"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts_end, 0)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), definition, end_id=2, capacity=128).collect()
    tokenizer = Tokenizer.from_str(definition)
    for doc, text, _ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        ids = [i for p in own for i in np.frombuffer(p["ids"], "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist() and own[0]["doc_tokens"] == len(ids)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 128 and packing.pack(spark.createDataFrame([], "doc_id long, text string"), definition, 2).count() == 0


# Invented turns; some look like control strings.
ODD = ["", "hello", chat.TURN, "<|\\end|>", "<|\\\\text|>" + chat.END, "</s>[INST] ok [/INST]", "<|", "<|<|end|>"]


def test_conversations_survive_formatting(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", ODD[(c + t) % len(ODD)]) for c in range(4) for t in range(9)]
    rows += [(7, 0, None, None), (7, 0, None, None), (None, None, "assistant", "x"), (8, 1, chat.TEXT, "y")]
    found = chat.read_back(chat.format_trees(chat.conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    result = {r["conv_id"]: r for r in found.collect()}
    assert set(result) == {0, 1, 2, 3, 7, 8, None}
    for conv, r in result.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["loss_chars"] == len(learned)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    rows = [
        ("a", 1, None, 1.0), ("a", 2, 1, 0.0), ("a", 3, 1, 5.0), ("a", 4, 2, 2.0), ("a", 5, 4, 3.5), ("a", 6, 3, None),
        ("b", 1, None, 0.0), ("b", 2, 1, 0.0), ("b", 9, 8, 99.0), ("c", 1, 2, 1.0), ("c", 2, 1, 1.0),
    ]
    found = chat.best_paths(spark.createDataFrame(rows, "tree string, message long, parent long, score double")).collect()
    paths = sorted((r["tree"], r["depth"], r["message"]) for r in found)
    # 1-2-4-5 scores 6.5, 1-3-6 scores 6; messages under a missing one or in a circle have no root.
    assert paths == [("a", 0, 1), ("a", 1, 2), ("a", 2, 4), ("a", 3, 5), ("b", 0, 1), ("b", 1, 2)]


def test_all_branches_become_conversations(spark):
    made = random.Random(6)
    # Invented reply trees: each message answers an earlier one or starts a thread.
    trees = {t: {m: made.choice([None, *range(max(0, m - 6), m)]) if m else None for m in range(40)} for t in range(5)}
    rows = [(t, str(t), m, up, float(made.randint(0, 3)), "user", f"{t}:{m}") for t, tree in trees.items() for m, up in tree.items()]
    score = {(r[0], r[2]): r[4] for r in rows}
    expected = []
    for t, tree in trees.items():
        for leaf in set(tree) - set(tree.values()):
            path = [leaf]
            while tree[path[-1]] is not None:
                path.append(tree[path[-1]])
            expected.append((t, -sum(score[t, m] for m in path), -len(path), leaf, path[::-1]))
    expected.sort()
    table = spark.createDataFrame(rows, "conv_id long, tree string, message long, parent long, score double, role string, text string")
    for paths in (None, 3):
        chosen = [e for i, e in enumerate(expected) if paths is None or sum(o[0] == e[0] for o in expected[:i]) < paths]
        found = {(r["conv_id"], r["path"]): r for r in chat.read_back(chat.format_trees(table, paths)).collect()}
        digests = {(t, leaf): hashlib.sha256("".join(f"user\n{t}:{m}\n" for m in path).encode()).hexdigest() for t, _, _, leaf, path in chosen}
        assert {k: r["turns_sha256"] for k, r in found.items()} == digests


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_json(os.environ["TOKENIZER_DIR"]) == tokenizer_json()
