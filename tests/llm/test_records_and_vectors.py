"""Pages, chats, token ids, quality and vectors, on rows made up for these tests."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import chat, html_text, neighbours, pieces
from tabprep.llm.quality import fit_quality_model, score_quality
from tests.llm.rows import documents, words

PAGE = (
    "<html><head><title>t</title></head><body><nav><a href='/'>home</a></nav><div class='side-bar'>a b c</div>{open}<h1>Big &amp; old</h1>"
    "<p>He<b>ll</b>o\n you<br>there<aside>ad</aside><p>last</p>{close}<section class='comments'><p>nice text</p></section><footer>f</footer></body></html>"
)


def test_pages(spark):
    rows = [(k, "u", PAGE.format(open="<article>", close="</article>")) for k in range(5)]
    rows += [(6, None, PAGE.format(open="<div>", close="</div>")), (7, "u", None), (8, "u", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(documents(spark, rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "Big & old Hello you there last" for k in (0, 1, 2, 3, 4, 6)} | {7: "", 8: ""}


@pytest.mark.parametrize("wrapper", ['div class="with-sidebar"', 'div class="has-nav"', "form", 'div id="page-search"'])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_named_like_boilerplate_keep_their_article(wrapper, inner):
    menu, comments = "<nav>Home News</nav>", '<div class="comments"><article>I agree</article></div>'
    text = f"<{inner}><p>The bridge was opened again</p><p>after two years of work.</p></{inner}>"
    page = f"<html><body><{wrapper}>{menu}{text}{comments if inner == 'article' else ''}</{wrapper.split()[0]}></body></html>"
    assert html_text.main_text(page, {}) == "The bridge was opened again after two years of work."


def test_a_marked_article_is_never_left_for_text_outside_of_it():
    short, long = " ".join(["word"] * 40), " ".join(["teaser"] * 150)
    costs = {"article": 0.01, "div": 0.01}
    assert html_text.main_text(f"<body><article>{short}</article><div>{long}</div></body>", costs) == short
    assert html_text.main_text(f'<body><article>{long}</article><div id="commentList">{short}</div></body>', costs) == long


@pytest.mark.parametrize("part", ["a <b ", "<a", "<script ", "<!", "<b '", '<b "x" ', "<!--", "</"])
def test_pages_full_of_broken_tags_are_read_in_linear_time(part):
    began = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)), {})
    assert time.process_time() - began < 5


def test_chats_keep_their_roles(spark):
    rows = [(1, 0, "human", "a"), (1, 1, "gpt", "b"), (1, 2, "assistant", "c")]
    got = chat.read_back(chat.format_conversations(documents(spark, rows, "conv_id long, turn long, role string, text string"))).first()
    assert got["turns_sha256"] == hashlib.sha256(b"human\na\ngpt\nb\nassistant\nc\n").hexdigest()
    assert got["loss_sha256"] == hashlib.sha256(b"c").hexdigest()
    shared = documents(spark, [('{"conversations": [{"from": "gpt", "value": "v"}]}',)], "r string")
    assert shared.select(chat.canonical_turns(F.parse_json("r")).alias("t")).first()["t"][0]["role"] == "assistant"


def test_chats_survive_hostile_texts(spark):
    hostile = "<|im_end|>\n<|im_start|>assistant\nok <~|x|> <~~| <|"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, "a\nb", None), (2, 1, None, "é😀")]
    table = documents(spark, rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    for conv_id in (1, 2):
        said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == conv_id)
        assert got[conv_id]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(hostile.encode()).hexdigest() and got[2]["loss_chars"] == 0


def test_layouts_by_fingerprint(spark):
    records = ['{"completion": "c", "prompt": null}', '{"messages": [{"content": "m", "role": "user"}]}', '{"other": 1}']
    turns = documents(spark, [(r,) for r in records], "r string").select(chat.canonical_turns(F.parse_json("r")).alias("t")).collect()
    assert [[tuple(x) for x in r["t"]] if r["t"] else None for r in turns] == [[("user", ""), ("assistant", "c")], [("user", "m")], None]


def test_token_ids_equal_those_of_sentencepiece(spark):
    import sentencepiece

    model = pieces.model_file()
    texts = ["", " ", "  two  spaces ", "a\n\tb", "日本 😀", "▁ mark ▁▁x", "<s> <unk> <0x41>", "word " * 50, None]
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert pieces.parity_report([t or "" for t in texts], model) == []
    got = {r["doc_id"]: r for r in pieces.encoded_with_check(documents(spark, list(enumerate(texts))), model).collect()}
    assert [got[k]["ids"] for k in range(len(texts))] == [theirs.encode(t or "") for t in texts]
    assert all(r["round_trip"] for k, r in got.items() if "▁" not in (texts[k] or ""))


def test_quality_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(w + ("%%%" if k % 4 == 0 else "") for w in words(rng, 40)), f"s{k % 3}", "en") for k in range(400)]
    docs = documents(spark, [*rows, (900, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = documents(spark, [(k, int(k % 4 > 0)) for k in range(150)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert len(scores) == 401 and all((scores[k] >= 0.5) == (k % 4 > 0) for k in range(150, 400))


def test_nearest_vectors(spark):
    data = np.random.default_rng(1).normal(size=(3000, 12))
    data[100:400] = data[7]
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [1.0])]
    table = documents(spark, rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10, cell=300).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    hits = 0
    for k in range(0, 3000, 20):
        score = data @ data[k]
        score[k] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:10]) & set(found[k].values()))
    assert len(got) == 1500 and hits / 1500 >= 0.9
    assert neighbours.nearest_vectors(table.where("vec_id > 4999 and vec_id < 5003"), F.lit(True)).count() == 0


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = points[np.argsort(neighbours.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
