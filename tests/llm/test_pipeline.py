import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.tables import write_tables


def test_stages_leave_each_clean_text_once(spark, tmp_path):
    # Made up for the test.
    words = "amber birch cedar delta ember flint grove heath inlet jetty knoll larch".split()
    footer = "All prices include tax but not the cost of sending."
    story = lambda w: " ".join(f"{w}{end} {end}{w}" for end in "wood ton ly ing er est ful less ness ish ward like some".split()) + "."
    texts = {i: f"{story(w)}\n{footer}" for i, w in enumerate(words)}
    texts |= {20: texts[3], 21: texts[3], 30: "home | about | contact\n" * 9, 31: "too short", 32: None, 33: "", 34: "Buy now. " * 50}
    rows = [(i, t, "en", "web1", len(t or "")) for i, t in texts.items()] + [(5, texts[5], "en", "web1", len(texts[5]))]
    base = write_tables(spark, tmp_path, {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long")})
    packed = corpus_pipeline.run(spark, base).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    length = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    # The first page keeps the line that all share, and a row that stands twice stays twice.
    want = [(i, length(texts[i] if i == 0 else story(w))) for i, w in enumerate(words)]
    assert sorted((r.doc_id, r.length) for r in packed) == sorted([*want, want[5]])
    empty = write_tables(spark, tmp_path / "none", {"documents": ([], "doc_id long, text string, lang string, source string, n_chars long")})
    assert corpus_pipeline.run(spark, empty).count() == 0
