"""Main text of pages, for pages with and without an article element."""

import pytest

from blotter.llm import page_text


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("<p>only  this</p>", "only this"), ("a < b &amp; c", "a < b & c"),
    ("<head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>Head</h1><p><b>One\n two<br><p>3 &lt; 4 &copy"
     "</article><footer>F</footer>", "Head\nOne two\n3 < 4 ©"),
    ("<script>var t='</p>';</script><article>x<style>p{}</style>y<div class='ad box'>buy</div><p>z", "xy\nz"),
    ("<main>kept<div id=comments><p>first!</div><form>Name <input></form></main>after", "kept"),
    ("<head><title>T</title><article>head left open", "head left open"), ("<title>T</title><p>no head", "no head"),
    ("<body class='with-sidebar'><article><h1 class=page-header>A</h1><p class=notice>Cookies!</p>after", "A\nafter"),
    ("<article>one <button>Share</button><select><option>1</select>line<menu><li>Open</menu></article>", "one line"),
    ("<article><p>one <button>never closed<p>two</article>", "one\ntwo"),
    ("<article>a<section id='related-work'>b</section><p class=share-price>c<div class=\"social-science w-1/2\">d</div>"
     "<div class='box social'>e</div><div id=Sidebar>f</div></article>", "a\nb\nc\nd"),
    ("<article>unfinished <a href='x", "unfinished"), ("<article><!-- no --><p title='a>b'>yes</p></article>", "yes"),
    ("<article>" + "<div>" * 300 + "deep" + "</div>" * 300 + "<p>end", "deep\nend"),
])
def test_main_text(source, text):
    assert page_text.main_text(source, None, []) == text


def test_template_finds_the_slot_with_the_text(spark):
    page = "<body><div class=top>Our site</div><div class=story><p>Story {0} about {0}</p><p>More {0}</p></div><div class=x>{0}</div></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i * 1001)) for i in range(8)]
    rows += [(90, None, None), (91, "http://b.org/", "<article>b</article>"), (91, "http://b.org/", "<article>b</article>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract(pages).collect())
    assert found[:8] == [(i, t := f"Story {i * 1001} about {i * 1001}\nMore {i * 1001}", len(t)) for i in range(8)]
    assert found[8:] == [(90, "", 0), (91, "b", 1), (91, "b", 1)]
    assert page_text.extract(pages.limit(0)).count() == 0


def test_all_containers_with_text_are_kept(spark):
    page = ("<body><div class=top>Our site</div><div class=story><p>Story {0}<ul><li>A long list of things for story {0}</ul>"
            "<blockquote>Said of {0}</blockquote></div><table><td>{0}<td>{0}</table>{1}</body>")
    rows = [(i, f"http://a.org/{i}", page.format(i, "<div class=more>Only here</div>" * (i == 7))) for i in range(8)]
    rows += [(8, "http://b.org/", "<div class=one>First part</div><div class=two>The longer second part</div>")]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    text = "Story {0}\nA long list of things for story {0}\nSaid of {0}\n{0}\n{0}"
    assert [r.text for r in found.orderBy("page_id").collect()] == [
        *(text.format(i) for i in range(7)), text.format(7) + "\nOnly here", "First part\nThe longer second part"]


def test_fixed_boxes_inside_articles_are_left_out(spark):
    page = ("<article><p>Story {0}</p><p class=notice>Cookies!</p><div class=hint>Read this on paper too</div>"
            "<div class=end>End of {0}</div></article>")
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(4)]
    rows += [(i, f"http://copies.org/{i}", page.format("copied")) for i in range(4, 9)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == [
        *(f"Story {i}\nEnd of {i}" for i in range(4)), *["Story copied\nRead this on paper too\nEnd of copied"] * 5]
