"""Licence notices in texts, found through a positional index of rare words.

The index lists where each word stands in each template notice.  Of each
notice's key phrase, the rarest words (by inverse document frequency over the
texts that may hold a notice) are looked up; hits that agree on where the
notice would begin vote for that place.  A notice counts when the words of its
key phrase stand there in full, so each one present gets its votes, however
many others the text holds.

Everything here is a DataFrame expression; the templates are a fixed list, so
the index does not grow with the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trellis.sources.stages import checkpoint

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_BETWEEN}]+"
#: Short phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_GPL = "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"
_LGPL = "this library is free software you can redistribute it and or modify it under the terms of the gnu"
_MPL = "this source code form is subject to the terms of the mozilla public license"
#: Label, words of a notice, and the phrase in it that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    (
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "apache license version 2 0 the license you may not use this file except in compliance",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms with or without modification"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    (
        "cc-by-nc-4.0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        "creative commons attribution noncommercial 4 0",
    ),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    (
        "cc-by-sa-4.0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        "creative commons attribution sharealike 4 0",
    ),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", "general public license version 2"),
    (
        "gpl-2.0",
        f"{_GPL} either version 2 of the license or at your option any later version",
        "gnu general public license as published by the free software foundation either version 2 of the license",
    ),
    ("gpl-2.0", f"{_GPL} version 2 of the license", "gnu general public license as published by the free software foundation version 2 of the license"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    (
        "gpl-3.0",
        f"{_GPL} either version 3 of the license or at your option any later version",
        "gnu general public license as published by the free software foundation either version 3 of the license",
    ),
    ("gpl-3.0", f"{_GPL} version 3 of the license", "gnu general public license as published by the free software foundation version 3 of the license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("lgpl", f"{_LGPL} lesser general public license as published by the free software foundation", "gnu lesser general public license as published"),
    ("lgpl", f"{_LGPL} library general public license as published by the free software foundation", "gnu library general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2.0", f"{_MPL} v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at", "mozilla public license v 2 0 if a copy of the mpl was not distributed"),
    ("mpl-2.0", f"{_MPL} version 2 0", "mozilla public license version 2 0"),
]
# Each phrase and key phrase holds one of these, so other texts need no closer look.
_HINT = rf"(?i)license|binary[{_BETWEEN}]+forms|hereby[{_BETWEEN}]+granted|cc[^0-9a-z]+by|creative[{_BETWEEN}]+commons"
#: Rare words looked up per notice, and how many must agree on a place.
RARE, VOTES = 3, 2


def _postings(spark: SparkSession) -> DataFrame:
    """(notice, label, word, place, key, length, keys) for every word of every notice; key marks the key phrase."""
    rows = []
    for number, (label, notice, key) in enumerate(NOTICES):
        words, wanted = notice.split(), key.split()
        first = next(i for i in range(len(words)) if words[i : i + len(wanted)] == wanted)
        rows += [(number, label, w, i, first <= i < first + len(wanted), len(words), len(wanted)) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "notice int, label string, word string, place int, key boolean, length int, keys int")


def _phrase_places(words: Column, phrase: str) -> Column:
    """Places in ``words`` where the words of ``phrase`` stand one after the other."""
    parts = phrase.split()
    # The last word is tested in the list itself, those before it by place.
    here = lambda w, i: reduce(lambda a, b: a & b, [F.get(words, i - k) == part for k, part in enumerate(reversed(parts))][1:], w == parts[-1])
    return F.filter(F.transform(words, lambda w, i: F.when(here(w, i), i - (len(parts) - 1))), lambda i: i.isNotNull())


def _notices(words: DataFrame) -> DataFrame:
    """(id, found, coverage): labels of the notices in each text, and the largest share of a notice's words in place."""
    postings = F.broadcast(_postings(words.sparkSession))
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    at = checkpoint(words.select("id", F.posexplode("words").alias("at", "word")).where(F.col("word").isin(vocabulary)).distinct(), "licence-words")
    texts = at.select("id").distinct().count()
    rarity = at.groupBy("word").agg((-F.log(F.count_distinct("id") / F.lit(float(max(texts, 1))))).alias("idf"))
    keys = postings.where("key").select("notice", "word").distinct().join(F.broadcast(rarity), "word")
    rare = keys.withColumn("n", F.row_number().over(Window.partitionBy("notice").orderBy(F.desc("idf"), "word"))).where(F.col("n") <= RARE)
    hits = at.join(F.broadcast(rare.select("notice", "word")), "word").join(postings.where("key"), ["notice", "word"])
    begin = (F.col("at") - F.col("place")).alias("begin")
    voted = hits.groupBy("id", "notice", begin).agg(F.count("*").alias("votes")).where(F.col("votes") >= VOTES).drop("votes")
    aligned = at.join(postings, "word").select("*", begin).join(voted, ["id", "notice", "begin"])
    checked = aligned.groupBy("id", "notice", "begin", "label").agg(
        F.count_if("key").alias("key_words"), F.first("keys").alias("keys"), (F.count("*") / F.first("length")).alias("coverage")
    )
    return checked.where("key_words = keys").groupBy("id").agg(F.collect_set("label").alias("found"), F.max("coverage").alias("coverage"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every text of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, places (where a phrase of ``PHRASES`` begins,
    counted in words from 0), phrase_labels, labels (those of notices too;
    both sorted) and score: the share of a found notice's words that are in
    place, at least 0.5 where a phrase occurs, else 0.  Null and empty texts
    hold nothing, rows repeated under one doc_id share what is found in them,
    and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    none = F.array().cast("array<string>")
    words = F.when(text.rlike(_HINT), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).otherwise(none)
    rows = docs.select(F.col("doc_id").alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), words.alias("words"))
    found = [_phrase_places(F.col("words"), phrase) for phrase in PHRASES]
    phrases = F.array_compact(F.array(*[F.when(F.size(f) > 0, F.lit(label)) for f, label in zip(found, PHRASES.values(), strict=True)]))
    rows = rows.withColumn("places", F.when(F.size("words") > 0, F.array_sort(F.concat(*found))).otherwise(F.array().cast("array<int>")))
    rows = checkpoint(rows.withColumn("phrase_labels", F.when(F.size("places") > 0, F.array_sort(phrases)).otherwise(none)), "licence-texts")
    notices = _notices(rows.where(F.size("words") > 0).select("id", "words"))
    by_phrase = F.when(F.size("places") > 0, 0.5).otherwise(0.0)
    return rows.drop("words").join(notices, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        "places",
        "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", F.coalesce("found", none))).alias("labels"),
        F.greatest(F.coalesce("coverage", F.lit(0.0)), by_phrase).alias("score"),
    )
