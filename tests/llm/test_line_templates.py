from eventide.llm.line_templates import without_templates
from eventide.llm.near_dedup import deduplicated


def test_recurring_templates_go_but_for_the_first(spark):
    def page(i):
        body = "\n".join(f"Page {'abcdefghijklmnop'[i]}{k} speaks of its own matter {'qrstuvwxyz'[k]}{'abcdefghijklmnop'[i]} only." for k in "0123456789"[:0] or range(6))
        return f"Posted by user {i} on 2024-01-{i + 1:02d} at noon sharp.\n{body}\nshort"

    copies = "One long line that all of these copies share from their start to their end.\nAnd a second line of which the same is true, word for word."
    rows = [(i, page(i), "z") for i in range(10)] + [(100 + i, copies, "z") for i in range(9)] + [(200, None, "z"), (201, "", "z"), (None, page(3), "z"), (3, page(3), "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    found = without_templates(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    got = found.collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[0].text == page(0) and by_id[0].n_dropped == 0
    for i in range(1, 10):
        assert by_id[i].text == page(i).split("\n", 1)[1] and (by_id[i].n_lines, by_id[i].n_dropped) == (8, 1)
    assert all(by_id[100 + i].text == copies for i in range(9))
    assert by_id[200].text is None and by_id[200].n_lines == 0 and by_id[201].text == ""
    assert by_id[None].text == page(3)
    assert without_templates(docs.limit(0)).count() == 0


def test_pages_of_mostly_furniture_lose_it(spark):
    # Made up for the test.
    footer = "All prices include tax but not the cost of sending, which depends on weight and country.\nOur shop is open on every working day from nine until five."
    words = "amber birch cedar delta ember flint grove heath inlet jetty".split()
    own = [f"{w} {w}wood stands by {w}ton {w}ly." for w in words]
    docs = spark.createDataFrame([(i, f"{x}\n{footer}") for i, x in enumerate(own)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in without_templates(docs).collect()}
    assert texts == {i: x if i else f"{x}\n{footer}" for i, x in enumerate(own)}


def test_short_lines_with_one_varying_word_are_templates(spark):
    # Made up for the test.
    names = "anna ben carla david emma felix greta henry iris jonas klara leo maria nils olga paul quinn rosa sven tina".split()
    story = lambda x: f"{x} {x}wood {x}ton {x}ly {x}ing {x}er {x}est {x}ful {x}less {x}ness {x}ish {x}ward {x}like {x}some."
    # The same word in all but one document: a chance match, not a varying field.
    text = lambda i, x: f"Posted by {x} in Travel\n{story(x)}" + ("\nThank you very little indeed" if i == 19 else "\nThank you very much indeed" if i < 7 else "")
    docs = spark.createDataFrame([(i, text(i, x)) for i, x in enumerate(names)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in without_templates(docs).collect()}
    assert texts == {i: text(i, x) if i == 0 else text(i, x).split("\n", 1)[1] for i, x in enumerate(names)}


def test_survivors_of_copies_lose_shared_lines(spark):
    # Made up for the test.
    words = "amber birch cedar delta ember flint grove heath inlet jetty knoll larch".split()
    footer = "All prices include tax but not the cost of sending."
    story = lambda w: " ".join(f"{w}{end} {end}{w}" for end in "wood ton ly ing er est ful less ness ish ward like some".split()) + "."
    pages = [(i, f"{story(words[max(i, 2) if i < 3 else i])}\n{footer}") for i in range(12)]  # 0, 1 and 2 are copies
    found = without_templates(spark.createDataFrame(pages, "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in deduplicated(found).collect()}
    assert kept == {i: text if i == 0 else text.split("\n")[0] for i, text in pages if i not in (1, 2)}


def test_passages_go_from_the_second_document_on(spark):
    # Made up for the test.
    passage = " ".join(f"word{'abcdefgh'[i % 8]}{'ijklmnop'[i // 8]}" for i in range(60)) + "."
    own = lambda c: "\n".join(" ".join(f"{c}{x}{y}" for y in "qrstuvwxyz") for x in "abcdefghijkl")
    rows = [(i, f"{own(c)}\n{passage}" if i < 2 else own(c)) for i, c in enumerate("mno")]
    found = {r.doc_id: r.text for r in without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: rows[0][1], 1: own("n"), 2: own("o")}


def test_repeated_rows_count_once(spark):
    # Made up for the test.
    rows = [(i % 7, f"Every reader of this page sees this very line.\nPage {'abcdefg'[i % 7] * 3} has one of its own.") for i in range(40)]
    found = without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:2] for r in found) == sorted(rows)
