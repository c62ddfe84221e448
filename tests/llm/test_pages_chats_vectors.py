"""Operators on pages, conversations and vectors.  All texts are made up for these tests."""

from __future__ import annotations

import os
import time

import numpy as np

from reelhouse.llm import chat_format, host_trust, main_content, neighbours
from reelhouse.llm.host_trust import Rule


def test_main_text_leaves_out_what_is_not_the_article(spark):
    article = "<h1>Fish &amp; chips</h1><p>Hot\n <b>oil</b>, cold <a href='#'>beer</a>.<p>Salt<br>vinegar<ul><li>One<li>Two</ul>"
    around = (
        "<!DOCTYPE html><title>No</title><script>if (a<b) '</p>'</script><header>Site</header><nav><a>Home</a></nav>{}"
        "<section class='comments'><p>First!</p></section><aside>More</aside><div id='cookie-notice'>We use them</div><footer>Foot</footer>"
    )
    want = "Fish & chips Hot oil, cold beer. Salt vinegar One Two"
    pages = [around.format(f"<article>{article}<form>Send</form><!-- no --></article>"), None, "", "<p></p>", "Only &lt;text", around.format(f"<article>{article}")]
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = main_content.extract_main_text(rows).orderBy("page_id").collect()
    assert [r.text for r in got[:5]] == [want, "", "", "", "Only <text"]
    assert main_content.extract_main_text(rows.limit(0)).count() == 0


def test_long_advert_within_an_unmarked_article():
    page = f"<div><p>One two three four five six</p><div class='advert'>{'buy ' * 50}</div><p>seven eight nine</p></div>"
    assert main_content.main_text(page, {"div": -0.1, "p": -0.1}) == "One two three four five six seven eight nine"


def test_urls_and_rules(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/")]
    urls = {
        "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://internet/": ("internet", "/", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    for row, want in zip(host_trust.judge_urls(pages, rules).orderBy("page_id").collect(), urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == want[:3] and row.verdict in ("allow", "block") and want[3] in (None, row.verdict)


def test_distrust_follows_links_backward_and_trust_forward(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [("http://good.org/", link("fine.com")), ("http://fine.com/", ""), ("http://bad.net/", ""), ("http://farm.com/", link("bad.net") * 3), ("http://far.com/", link("farm.com"))]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = host_trust.judge_urls(rows, [Rule("allow", "org"), Rule("block", "net")])
    assert {r.host: r.verdict for r in got.collect()} == {"good.org": "allow", "fine.com": "allow", "bad.net": "block", "farm.com": "block", "far.com": "block"}


def test_conversations_can_be_read_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    nasty = ["<|end|>", "a<", "\\|b <\\|turn|>", "", "né 🙂\n ", "</s>[INST]", " x"]
    said = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(nasty * 2)] + [(2, 0, None, None), (2, None, "assistant", "first")]
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), path).collect()}
    assert chat_format.read_turns(got[1].formatted) == [(r, t) for _, _, r, t in said[:14]]
    assert chat_format.read_turns(got[2].formatted) == [("assistant", "first"), ("", "")]
    with open(path, encoding="utf-8") as file:
        tokenizer = chat_format.load_tokenizer(file.read())
    assert chat_format.read_masked(tokenizer, got[1].input_ids, got[1].loss_mask) == [t for _, _, r, t in said[:14] if r == "assistant" and t]


def test_search_goes_on_while_it_finds_nearer_vectors(spark):
    nodes = spark.createDataFrame([(i, [float(i)]) for i in range(1, 11)], "node long, embedding array<double>")
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(1, 10)], neighbours.EDGE)
    found = neighbours.search_graph(nodes.where("node = 1").select("node"), neighbours.encode(nodes), chain, beam=3)
    assert {r.node for r in found.collect()} == {8, 9, 10}


def test_nearest_neighbours_reach_recall(spark):
    rows = np.random.default_rng(4).standard_normal((1500, 24)).astype(np.float32)
    rows[100:400] = rows[100]  # one vector many times
    made = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(made, "vec_id long, embedding array<float>")).collect()
    exact, hits = rows.astype(float) @ rows.astype(float).T, []
    for q in range(0, 1500, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21)) and q not in {r.vec_id for r in mine}
        assert np.allclose([r.score for r in mine], exact[q, [r.vec_id for r in mine]])
        order = np.lexsort((np.arange(1500), -exact[q]))
        hits.append(len({r.vec_id for r in mine} & set([i for i in order if i != q][:20])))
    assert np.mean(hits) >= 18 and {r.query_id for r in got} == set(range(0, 1500, 20))


def test_a_long_chain_of_hosts_gets_one_verdict(spark):
    """All hosts are made up; each links to the next, and the last is blocked."""
    names = [f"h{k}.com" for k in range(30)] + ["bad.net"]
    rows = [(k, f"http://{name}/", f'<a href="http://{after}/">x</a>') for k, (name, after) in enumerate(zip(names, [*names[1:], "bad.net"], strict=True))]
    got = host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [Rule("block", "net")])
    assert {r.verdict for r in got.collect()} == {"block"}


def test_tags_that_never_close_take_linear_time():
    """The markup is broken on purpose."""
    for start in ("<a ", "<script ", "<! ", '<a b="'):
        began = time.process_time()
        assert main_content.main_text(f"<p>one two</p>{start * 40_000}", {"p": -0.1}).startswith("one two")
        assert time.process_time() - began < 5


def test_a_small_host_graph_takes_few_tasks(spark):
    edges = spark.createDataFrame([("allow", f"h{i}.org", f"h{i + 1}.org", 1.0) for i in range(9)], "kind string, src string, dst string, weight double")
    seeds = spark.createDataFrame([("allow", "h0.org", 1.0)], "kind string, host string, start double")
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        ranks = host_trust.spread(edges, seeds)
        assert ranks.rdd.getNumPartitions() == 1
        assert ranks.count() == 10
    finally:
        spark.conf.set(adaptive, before)
