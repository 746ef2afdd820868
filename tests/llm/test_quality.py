import re
import textwrap
from collections import Counter

from eventide.llm import quality

# Texts made up for the test.
TEXTS = [
    None, "", "   \n\t", "one", "a b c d e f g h " * 3, "The cat sat on the mat. " * 10,
    "Home | About | Contact | Login\n" + "A plain sentence with enough words to stay, repeated by nobody at all today.\n" * 1
    + "Another sentence follows here, and it brings its own words along to be counted.",
    "BUY NOW!! CHEAP STUFF!! CLICK!!\nWE SELL ALL!!", "x\x0by\x0cz q r", "same line.\n\nsame line.\nother line.\n\n",
    " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i % 40}" for i in range(3000)),
]


def expected(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, quality string")
    rows = {r.doc_id: r.quality for r in quality.measured(docs).collect()}
    for i, text in enumerate(TEXTS):
        q = rows[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == expected(text), i


def test_failing_lines_go_and_clean_text_stays(spark):
    clean = "\n".join(f"Sentence {i} tells of number {i * i} and of its {i}th matter." for i in range(5))
    docs = spark.createDataFrame(
        [(1, clean, 7), (2, "Home | News | Sport | Weather\n" + clean, 7), (3, "Home | News | Sport | Weather | Mail\n" * 9 + clean, 7),
         (4, None, 7), (2, "Home | News | Sport | Weather\n" + clean, 7)],
        "doc_id long, text string, n_chars long")
    out = quality.cleaned(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect()) == [(1, clean, len(clean)), (2, clean, len(clean)), (2, clean, len(clean))]
    assert quality.cleaned(docs.limit(0)).count() == 0


def test_wrapped_prose_stays_whole(spark):
    # Made up for the test.
    prose = "In the spring Anna Berg went by train to Lower Saxony, where Karl Stein and Maria Wolf had bought an old mill near Celle, and she stayed there until the first snow fell on the roofs of the village. Nobody had told her how quiet the River Aller would be."
    wrapped = textwrap.fill(prose, 60)
    menu = "home\nabout us\nour prices\ncontact\n"
    docs = spark.createDataFrame([(1, wrapped), (2, menu + wrapped)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.cleaned(docs).collect()} == {1: wrapped, 2: wrapped}


def test_prose_of_many_scripts_and_about_policies_stays(spark):
    # Made up for the test.
    texts = [
        "नदी रात में दो मीटर ऊपर आ गई और शहर ने नीचे वाला पुल शुक्रवार तक बंद कर दिया है ताकि लोग सुरक्षित रहें।\nकिसी को चोट नहीं लगी और सब लोग अपने घर लौट गए।",
        "แม่น้ำ เพิ่ม ขึ้น สอง เมตร ใน เวลา กลางคืน และ เมือง ปิด สะพาน ล่าง จนถึง วันศุกร์\nไม่มี ใคร ได้รับ บาดเจ็บ และ ทุกคน กลับ บ้าน แล้ว",
        "هل ارتفع النهر مترين في الليل وأغلقت المدينة الجسر السفلي حتى يوم الجمعة على الأقل يا صديقي العزيز؟\nلم يصب أحد بأذى وعاد الجميع إلى منازلهم بسلام.",
        "دریا رات میں دو میٹر بلند ہوا اور شہر نے نیچے والا پل جمعہ تک بند کر دیا ہے تاکہ لوگ محفوظ رہیں۔",
        "The company changed its privacy policy in May, and it told all of its customers by letter.\nMost of them did not read more than the first line of it.",
    ]
    furniture = "Click here to read more.\nSubscribe to our newsletter!\nPrivacy Policy and Terms of Use.\n"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9, furniture + texts[-1])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in quality.cleaned(docs).collect()}
    assert found == {**dict(enumerate(texts)), 9: texts[-1]}
