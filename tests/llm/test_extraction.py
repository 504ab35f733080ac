import itertools
import math

from contactflow.llm.extraction import Model, Tree, main_text_report
from contactflow.llm.labelled_pages import PAGES

# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad --><div class="ad">Cheap lamps here.</div>
<article><h1>A &amp;amp; B</h1><p><b>First  line&nbsp;here.<br><p>Second &lt;one&gt;
 wraps.</p><p>Ü &#8364;5</p></article><div class="comments"><p>I do not agree with this article at all.</p></div>
<footer>&copy; x.example &middot; Words at the end.</footer></body></html>"""
TEXT = "A &amp; B\nFirst line here.\nSecond <one> wraps.\nÜ €5"


def test_marginals_are_those_of_the_whole_model():
    model = Model(PAGES)
    tree = Tree("<article><h1>Head</h1><p>Some text</p></article><div class=ad>Buy</div><footer>End</footer>")
    n, weight, content = len(tree.parent), 0.0, [0.0] * len(tree.parent)
    for labels in itertools.product((0, 1), repeat=n):
        score = math.exp(sum(model.factors(tree.features[i])[labels[tree.parent[i]]][labels[i]] for i in range(1, n)))
        score *= 1 if labels[0] else 1e-6
        weight += score
        content = [c + score * y for c, y in zip(content, labels)]
    assert all(math.isclose(a, b / weight, rel_tol=1e-6) for a, b in zip(model.marginals(tree), content))


def test_main_text_of_unseen_and_odd_pages(spark, tmp_path):
    pages = [PAGE, None, "", "<", "<article><p>Open ended", PAGE.replace("</body></html>", ""), "<nav><a>Only a menu</a></nav>"]
    rows = [(i, f"u{i}", p, "x") for i, p in enumerate(pages)]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in main_text_report(spark, str(tmp_path)).collect()}
    assert got[0].text == got[5].text == TEXT and got[0].n_chars == len(TEXT)
    assert [got[i].text for i in (1, 2, 6)] == ["", "", ""] and got[4].text == "Open ended"


def test_labelled_pages_are_learned():
    model = Model(PAGES)
    wrong = total = 0
    for page in PAGES:
        tree = Tree(page)
        for text, marked, p in zip(tree.text, tree.marked, model.marginals(tree)):
            total += text is not None
            wrong += text is not None and marked != (p > 0.5)
    assert wrong <= 0.05 * total
