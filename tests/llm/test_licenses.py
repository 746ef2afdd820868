import random

from eventide.llm.licenses import PHRASES, license_scan


def test_phrases_notices_and_odd_rows(spark):
    texts = {
        1: "Some text. All rights  reserved! Licensed under CC BY-NC 4.0.",
        2: "This work is under the GNU General\nPublic-License, and the general public license again.",
        3: "general public of the license; all rights; cc, bye", 4: None, 5: "", 6: "cc by cc by", 7: "by",
        8: "Permission is hereby granted, free of any charge, to any person obtaining copies of this software and associated documentation files.",
        9: "x " * 50000 + "all rights reserved",
    }
    rows = spark.createDataFrame([(i, t, "z") for i, t in texts.items()] + [(1, texts[1], "z"), (None, "cc by", "z")], "doc_id long, text string, labels string")
    found = license_scan(rows).collect()
    assert len(found) == len(texts) + 2
    by_id = {r.doc_id: tuple(r)[1:7] for r in found}
    assert by_id[1] == (12, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert by_id[2] == (15, 2, 6, 11, "gpl", "gpl")
    assert by_id[3] == (9, 0, None, None, "", "")
    assert by_id[4] == by_id[5] == (0, 0, None, None, "", "")
    assert by_id[6] == (4, 2, 0, 2, "cc-by", "cc-by")
    assert by_id[8][4:] == ("", "mit")
    assert by_id[9][:4] == (50003, 1, 50000, 50000)
    assert by_id[None][4] == "cc-by"
    assert all(0 <= r.score <= 1 for r in found)
    assert license_scan(rows.limit(0)).count() == 0


def test_variants_and_notices_with_added_words(spark):
    texts = {
        "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by,cc-by-nc-sa": "Text and images: licensed under CC BY-NC-SA 4.0",
        "bsd": "Redistribution and use in source and binary forms, with or without any kind of modification, are permitted provided that all of these the following conditions are met:",
        "apache,mit": "Licensed under the Apache License, Version 2.0. Parts are released under the MIT license.",
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    assert [r.labels for r in sorted(license_scan(rows).collect())] == list(texts)


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    words = "all rights reserved general public license cc by the".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(300)]
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        held = text.split()
        places = [(k, label) for label, phrase in PHRASES for k in range(len(held)) if held[k : k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(held), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
