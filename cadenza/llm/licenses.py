"""Finding licences that texts name, abbreviate or grant, by ordered signatures.

A signature is a pattern over the words of a text and belongs to a licence.  Each one is
tried only on texts that hold its keyword, the longest text that all of its matches contain, and only
texts with one of a few hints are looked at closely.  Where the
places that two signatures found lie one in the other, the wider one stands; of equal ones, the
one listed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.corpus import read_documents
from cadenza.llm.urls import LOWER, UPPER

OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: What every signature and phrase needs somewhere in the text, before case and punctuation are gone.
HINT = (
    rf"(?i)licen[cs]|copyright|domain|commons|spdx|permission|permitted|redistribution|implied|bsd|apache|[gme]pl|eupl|cddl|wtfpl"
    rf"|(?:^|[{OTHER}])cc(?:0|[{OTHER}])|(?:under|the)[{OTHER}]+(?:mit|isc|zlib)"
)
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label and name of each licence.  Names are patterns over lower-case words with one space between them.
LICENSES = (
    ("afl-3.0", r"academic free licen[cs]e(?: v| version)?(?: 3(?: 0)?)?"),
    ("agpl-3.0", r"gnu affero general public licen[cs]e(?: v| version)?(?: ?3(?: 0)?)?"),
    ("apache-1.1", r"apache(?: software)? licen[cs]e(?: v| version)? ?1 1"),
    ("apache-2", r"apache(?: software)? licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("apache", r"apache(?: software)? licen[cs]e"),
    ("artistic-2.0", r"artistic licen[cs]e(?: v| version)?(?: 2(?: 0)?)?"),
    ("blueoak-1.0.0", r"blue oak model licen[cs]e(?: 1 0 0)?"),
    ("bsd-2-clause", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[cs]e"),
    ("bsd-3-clause", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[cs]e"),
    ("bsd-4-clause", r"(?:original bsd|bsd 4 clause|4 clause bsd) licen[cs]e"),
    ("bsd", r"bsd(?: style)? licen[cs]e"),
    ("bsl-1.0", r"boost software licen[cs]e(?: v| version)?(?: 1 0)?"),
    ("busl-1.1", r"business source licen[cs]e(?: 1 1)?"),
    ("cc0-1.0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", r"creative commons attribution(?: \d 0)?(?: international| unported| generic)?"),
    ("cc-by-nc", r"creative commons attribution non ?commercial(?: \d 0)?(?: international| unported)?"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:atives|ative works|s)(?: \d 0)?"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike(?: \d 0)?"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:atives|ative works|s)(?: \d 0)?"),
    ("cc-by-sa", r"creative commons attribution share ?alike(?: \d 0)?"),
    ("cddl-1.0", r"common development and distribution licen[cs]e(?: 1 0)?"),
    ("cecill-2.1", r"cecill(?: free software)? licen[cs]e(?: v?2 1)?"),
    ("cpl-1.0", r"common public licen[cs]e(?: v?1 0)?"),
    ("ecl-2.0", r"educational community licen[cs]e(?: v| version)?(?: 2 0)?"),
    ("epl-1.0", r"eclipse public licen[cs]e(?: v| version)? ?1 0"),
    ("epl-2.0", r"eclipse public licen[cs]e(?: v| version)?(?: ?2 0)?"),
    ("eupl-1.2", r"european union public licen[cs]e(?: v?1 2)?"),
    ("gfdl-1.3", r"gnu free documentation licen[cs]e(?: v| version)?(?: ?1 \d)?"),
    ("gpl-2.0", r"gnu general public licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("gpl-3.0", r"gnu general public licen[cs]e(?: v| version)? ?3(?: 0)?"),
    ("gpl", r"gnu general public licen[cs]e"),
    ("isc", r"isc licen[cs]e"),
    ("lgpl-2.1", r"gnu lesser general public licen[cs]e(?: v| version)? ?2 1"),
    ("lgpl-3.0", r"gnu lesser general public licen[cs]e(?: v| version)?(?: ?3(?: 0)?)?"),
    ("lppl-1.3c", r"latex project public licen[cs]e(?: v?1 3c?)?"),
    ("mit", r"mit licen[cs]e"),
    ("mit", r"(?:mit x11|mit expat|expat) licen[cs]e"),
    ("mpl-1.1", r"mozilla public licen[cs]e(?: v| version)? ?1 1"),
    ("mpl-2.0", r"mozilla public licen[cs]e(?: v| version)?(?: ?2 0)?"),
    ("ms-pl", r"microsoft public licen[cs]e"),
    ("ms-rl", r"microsoft reciprocal licen[cs]e"),
    ("mulanpsl-2.0", r"mulan permissive software licen[cs]e(?: v?2)?"),
    ("ncsa", r"university of illinois ncsa open source licen[cs]e"),
    ("odbl-1.0", r"open (?:data commons open )?database licen[cs]e(?: v?1 0)?"),
    ("ofl-1.1", r"sil open font licen[cs]e(?: v| version)?(?: ?1 1)?"),
    ("osl-3.0", r"open software licen[cs]e(?: v| version)?(?: ?3 0)?"),
    ("php-3.01", r"php licen[cs]e(?: v| version)?(?: ?3 01)?"),
    ("postgresql", r"postgresql licen[cs]e"),
    ("psf-2.0", r"python software foundation licen[cs]e(?: v?2)?"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in|in to|into|to) the public domain"),
    ("ruby", r"ruby licen[cs]e"),
    ("sspl-1.0", r"server side public licen[cs]e(?: v?1)?"),
    ("unlicense", r"the unlicense"),
    ("upl-1.0", r"universal permissive licen[cs]e(?: v?1 0)?"),
    ("w3c", r"w3c software(?: notice and)? licen[cs]e"),
    ("wtfpl", r"do what the f\w+ you want to public licen[cs]e"),
    ("zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("zpl-2.1", r"zope public licen[cs]e(?: v?2 1)?"),
)
#: A version's number may follow at once, or after a space, "v" or "version".
V = " ?(?:v|version)? ?"
#: Abbreviations, written and used like names.  Those that also mean other things need a version.
SHORT = (
    ("agpl-3.0", rf"agpl{V}3(?: 0)?"),
    ("agpl", "agpl"),
    ("apache-2", rf"apache{V}2 0"),
    ("apache-2", rf"apache{V}2 licen[cs]e"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-2-clause", "2 clause bsd"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "3 clause bsd"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("bsd-4-clause", "4 clause bsd"),
    ("cc-by-nc-nd", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", r"cc by sa(?: \d \d)?"),
    ("cc-by", r"cc by(?: \d \d)?"),
    ("cddl-1.0", rf"cddl{V}1 0"),
    ("epl-1.0", rf"epl{V}1 0"),
    ("epl-2.0", rf"epl{V}2 0"),
    ("eupl-1.2", rf"eupl{V}1 2"),
    ("gpl-2.0", rf"gpl{V}2(?: 0)?"),
    ("gpl-3.0", rf"gpl{V}3(?: 0)?"),
    ("gpl", "gpl"),
    ("lgpl-2.0", rf"lgpl{V}2(?: 0)?"),
    ("lgpl-2.1", rf"lgpl{V}2 1"),
    ("lgpl-3.0", rf"lgpl{V}3(?: 0)?"),
    ("lgpl", "lgpl"),
    ("mpl-1.1", rf"mpl{V}1 1"),
    ("mpl-2.0", rf"mpl{V}2(?: 0)?"),
    ("wtfpl", "wtfpl"),
)
#: Names that mean a licence only where something is put under it.
BARE = (("apache", "apache"), ("bsd", "bsd"), ("isc", "isc"), ("mit", "mit"), ("zlib", "zlib"))
BSD = "redistribution and use in source and binary forms with or without modification are permitted"
FSF = "(?: as published by the free software foundation)?(?: either)? version "
#: What licences say themselves, in files that may not name them.
GRANTS = (
    ("apache-1.1", BSD + ".{0,1500}?end user documentation included with the redistribution.{0,900}?endorse or promote products"),
    ("bsd-4-clause", BSD + ".{0,900}?all advertising materials mentioning.{0,900}?endorse or promote products"),
    ("bsd-3-clause", BSD + ".{0,1200}?endorse or promote products"),
    ("bsd-2-clause", BSD + ".{0,900}?provided with the distribution this software is provided"),
    ("bsd", BSD),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal with the software"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)?(?: to deal in the software)?"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("upl-1.0", "permission is hereby granted free of charge and under any and all copyright rights"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("agpl-3.0", f"gnu affero general public license{FSF}3"),
    ("lgpl-2.0", f"gnu (?:library|lesser) general public license{FSF}2(?: 0)?"),
    ("lgpl-2.1", f"gnu (?:library|lesser) general public license{FSF}2 1"),
    ("lgpl-3.0", f"gnu lesser general public license{FSF}3"),
    ("gpl-2.0", f"gnu general public license{FSF}2"),
    ("gpl-3.0", f"gnu general public license{FSF}3"),
)
#: Ways to name a licence, surest first, and how sure each one is: an identifier, a grant, a copy, a mention.
FORMS = (
    (1.0, r"spdx licen[cs]e identifier {id}"),
    (0.9, r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?{name}"),
    (0.8, r"(?:see|copy of|subject to) the {name}"),
    (0.6, r"{name}"),
)


def keyword(pattern: str) -> str:
    """The longest text that every match of a pattern contains: what is neither optional nor a choice."""
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)\??", "\n", pattern)
    return max(re.split(r"\n|(?:\[[^]]*\]|\\\w|\.)(?:[+*?]|\{[^}]*\}\??)?|.\?", pattern), key=len)


def signatures() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and certainty of every signature, in order: grants, then each form of each name."""
    found = [(label, grant, 1.0) for label, grant in GRANTS]
    for sure, form in FORMS:
        if "{id}" in form:
            labels = dict.fromkeys(label for label, _ in LICENSES + SHORT)
            found += [(x, form.format(id=" ".join(re.split("[-.]", x))), sure) for x in labels]
        else:
            names = LICENSES + SHORT + BARE * (" under " in form)
            found += [(label, form.format(name=name), sure) for label, name in names]
    return [(label, keyword(f" {pattern}"), f" {pattern}(?= )", sure) for label, pattern, sure in found]


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of each match of a pattern."""
    between, matches = F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))
    return F.aggregate(
        F.arrays_zip(between.alias("gap"), matches.alias("match")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("found")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["gap"]) + F.coalesce(F.length(m["match"]), F.lit(0))).alias("at"),
            F.when(m["match"].isNull(), a["found"]).otherwise(F.array_append(a["found"], F.struct(
                (a["at"] + F.length(m["gap"])).alias("start"), (a["at"] + F.length(m["gap"]) + F.length(m["match"])).alias("end")
            ))).alias("found"),
        ),
        lambda a: a["found"],
    )


def find_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what licences each text names.

    ``n_words`` counts words of letters and digits.  ``phrases`` lists where the fixed phrases stand (``start`` in
    words, ``label``), ``detections`` what the signatures found (``start`` and ``end`` in the words joined by spaces, ``label``, ``sure``).
    A null text counts as empty.  Every row is judged on its own.
    """
    df = df.drop("n_words", "phrases", "detections")
    whole = F.coalesce(F.col(text), F.lit(""))
    hinted = df.withColumn("n_words", F.regexp_count(whole, F.lit(f"[^{OTHER}]+")).cast("long"))
    joined = F.regexp_replace(F.translate(whole, UPPER, LOWER), f"[{OTHER}]+", " ")
    hinted = hinted.withColumn("__joined", F.when(whole.rlike(HINT), F.concat(F.lit(" "), F.btrim(joined), F.lit(" "))))
    listed = F.array(*(
        F.struct(F.lit(i).alias("rank"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"))
        for i, (label, keyword, pattern, sure) in enumerate(signatures())
    ))
    hits = F.flatten(F.transform(
        F.filter(listed, lambda s: F.contains("__joined", s["keyword"])),
        lambda s: F.transform(_places(F.col("__joined"), s["pattern"]), lambda p: F.struct(
            p["start"].alias("start"), (-p["end"]).alias("back"), s["rank"].alias("rank"), s["label"].alias("label"), s["sure"].alias("sure")
        )),
    ))
    found = hinted.withColumns({
        "__words": F.when(F.col("__joined").isNotNull(), F.split(F.btrim("__joined"), " ")),
        "__hits": F.when(F.col("__joined").isNotNull(), F.sort_array(hits)),
    })

    def starts(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def here(word: Column, i: Column) -> Column:
            same = word == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (F.get("__words", i + k) == part)
            return F.when(same, F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

        return F.filter(F.transform("__words", here), lambda p: p.isNotNull())

    kind = "array<struct<start: int, end: int, label: string, sure: double>>"
    # Sorted by start, the widest first: whatever doesn't reach beyond the ones before it lies within one of them.
    standing = F.aggregate(
        "__hits",
        F.struct(F.lit(-1).alias("reach"), F.array().cast(kind).alias("kept")),
        lambda a, h: F.when(-h["back"] <= a["reach"], a).otherwise(F.struct(
            (-h["back"]).alias("reach"),
            F.array_append(a["kept"], F.struct(h["start"].alias("start"), (-h["back"]).alias("end"), h["label"].alias("label"), h["sure"].alias("sure"))).alias("kept"),
        )),
        lambda a: a["kept"],
    )
    phrases = F.concat(*(starts(p, label) for p, label in PHRASES.items()))
    both = F.struct(
        F.coalesce(phrases, F.array().cast("array<struct<start: bigint, label: string>>")).alias("phrases"),
        F.coalesce(standing, F.array().cast(kind)).alias("detections"),
    )
    return found.select(*df.columns, "n_words", F.inline(F.array(both)))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Fixed phrases and licences found in every document."""
    df = find_licenses(read_documents(spark, root).select("doc_id", "text"))

    def listed(*labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    base = F.col("phrases.label")
    return df.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(base, F.col("detections.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("detections.sure"), F.lit(0.0))).alias("score"),
    )
