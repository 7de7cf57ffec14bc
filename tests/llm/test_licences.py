import random
import re

from trellis.llm.licences import NOTICES, PHRASES, scan_licences


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    return len(words), sorted(places), sorted(labels)


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    some = ["MIT", "license", "License", "apache", "general", "public", "é", "x1", "K"]
    texts = ["".join(w + rng.choice([" ", "-", "\n", "_.", ""]) for w in rng.choices(some, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "MIT License", "mit license " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.places, r.phrase_labels) for r in scan_licences(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_notices(spark):
    rows = [(i, f"Some words of the text.\n{notice.upper()}! And {'more of it ' * 30}") for i, (_, notice, _) in enumerate(NOTICES)]
    rows += [(100, "Licensed under CC BY-NC 4.0."), (101, "licensed by the version 2 of a license under this"), (102, "Licensed under CC BY-NC 4.0."), (102, "Licensed under CC BY-NC 4.0.")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = {r.doc_id: r.labels for r in got}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in labels[i]
    assert labels[100] == labels[102] == ["cc-by-nc-4.0"] and labels[101] == []
    assert len(got) == len(rows) and all(r.score == 1 for r in got if r.doc_id != 101)
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    bsd, mit = (next(notice for _, notice, _ in NOTICES if notice.startswith(start)) for start in ("redistribution", "permission"))
    apache = "Licensed under the Apache License, Version 2.0"
    # The words of the common notice are the least rare ones of the first text.
    rows = [(0, f"{bsd}. {mit}. {apache}")] + [(i, apache) for i in range(1, 30)]
    labels = {r.doc_id: r.labels for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert labels[0] == ["apache", "apache-2.0", "bsd", "mit"] and labels[1] == ["apache", "apache-2.0"]


def test_notices_wrapped_between_any_two_words(spark):
    rows = [(i, "// " + notice.replace(" ", "\n// ")) for i, (_, notice, _) in enumerate(NOTICES)]
    labels = {r.doc_id: r.labels for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [label for i, (label, _, _) in enumerate(NOTICES) if label not in labels[i]] == []


def test_standard_headers(spark):
    gnu = "it under the terms of the GNU {} as published by\n * the Free Software Foundation{} of the License, or\n * (at your option) any later version."
    program = "This program is free software: you can redistribute it and/or modify\n * "
    headers = {
        "Creative Commons Attribution 4.0 International License": ["cc-by-4.0"],
        "Creative\nCommons Attribution 4.0": ["cc-by-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa-4.0"],
        program + gnu.format("General Public License", ", either version 3"): ["gpl", "gpl-3.0"],
        program + gnu.format("General Public License", "; either version 2"): ["gpl", "gpl-2.0"],
        program + gnu.format("General Public License", "; version 2"): ["gpl", "gpl-2.0"],
        program + gnu.format("Lesser General Public License", ", either version 3"): ["gpl", "lgpl"],
        program + gnu.format("Library General Public License", "; either version 2"): ["gpl", "lgpl"],
        "subject to the terms of the Mozilla Public License, version 2.0.": ["mpl-2.0"],
    }
    got = scan_licences(spark.createDataFrame(list(enumerate(headers)), "doc_id long, text string")).collect()
    assert {list(headers)[r.doc_id]: r.labels for r in got} == headers
