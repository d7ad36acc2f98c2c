"""Finding license notices in texts with ordered signature rules.

Texts are reduced to lower-case words, so notices match across punctuation and
line breaks. A rule is a regular expression over words with a priority and a
keyword, a piece of text that every match contains. A text is only searched for
the rules whose keyword it contains. Of
the detections, one that lies inside another's stretch of words is suppressed
unless its own priority is higher, so "gnu lesser general public license"
names one license and not also the one whose name it contains.

The three base phrases are counted apart from this and are never suppressed.
A NULL or empty text has no words and no detections. Equal rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import let, literal_array, lower_ascii, read_table, running, spans

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_LICENSE = "licen[cs]e"


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int


def numbered(name: str, major: int, minor: int = 0) -> str:
    """`name` with its version as people write it: "v2", "version 2.0", or "version 2 of the" in front."""
    number = f"{major} {minor}" if minor else f"{major}(?: 0)?"
    between = "(?: [a-z]{1,3}pl)?(?: as published by the free software foundation)?(?: either)?(?: version| ver| v)? ?v?"
    return f"(?:{name}{between}{number}|version {number} of the {name})"


_GPL, _LESSER = f"(?:gnu )?general public {_LICENSE}", f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_APACHE, _MOZILLA, _ECLIPSE = f"apache(?: software| org licenses)? {_LICENSE}", f"mozilla public {_LICENSE}", f"eclipse public {_LICENSE}"

# label, a keyword and the names that mean the license wherever they stand, then a keyword and the
# short names that mean it only in a grant, an identifier tag or next to the word "license".
FAMILIES = (
    ("mit", "mit ", f"(?:mit|expat mit) {_LICENSE}", " mit ", "mit"),
    ("mit", "expat", f"expat {_LICENSE}", "expat", "expat"),
    ("mit-0", "mit ", f"mit no attribution(?: {_LICENSE})?", "mit 0", "mit 0"),
    ("x11", "x11 ", f"x11 {_LICENSE}", "x11", "x11"),
    ("isc", " isc ", f"isc {_LICENSE}", " isc ", "isc"),
    ("apache-2.0", "apache", numbered(_APACHE, 2), "apache", numbered("apache", 2)),
    ("apache-1.1", "apache", numbered(_APACHE, 1, 1), "apache", numbered("apache", 1, 1)),
    ("apache", "apache", _APACHE, "apache", "apache"),
    ("bsd-2-clause", "bsd", f"(?:simplified bsd|bsd 2 clause|(?:2|two) clause bsd|freebsd {_LICENSE})", "bsd 2", "bsd 2(?: clause)?"),
    ("bsd-3-clause", "bsd", f"(?:(?:new|modified|revised) bsd {_LICENSE}|bsd 3 clause|(?:3|three) clause bsd)", "bsd 3", "bsd 3(?: clause)?"),
    ("bsd-4-clause", "bsd", f"(?:(?:original|old) bsd {_LICENSE}|bsd 4 clause|(?:4|four) clause bsd)", "bsd 4", "bsd 4(?: clause)?"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)", "0bsd", "0bsd"),
    ("bsd", "bsd", f"bsd(?: style| type)? {_LICENSE}", " bsd ", "bsd"),
    ("gpl-2.0", "general public", numbered(_GPL, 2), "gpl", numbered("(?:gnu )?gpl", 2)),
    ("gpl-3.0", "general public", numbered(_GPL, 3), "gpl", numbered("(?:gnu )?gpl", 3)),
    ("gpl", "general public", _GPL, "gpl", "(?:gnu )?gpl"),
    ("lgpl-2.0", "general public", numbered(_LESSER, 2), "lgpl", numbered("(?:gnu )?lgpl", 2)),
    ("lgpl-2.1", "general public", numbered(_LESSER, 2, 1), "lgpl", numbered("(?:gnu )?lgpl", 2, 1)),
    ("lgpl-3.0", "general public", numbered(_LESSER, 3), "lgpl", numbered("(?:gnu )?lgpl", 3)),
    ("lgpl", "general public", _LESSER, "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3.0", "affero", f"(?:{numbered(f'(?:gnu )?affero general public {_LICENSE}', 3)}|(?:gnu )?affero general public {_LICENSE})",
     "agpl", f"(?:{numbered('(?:gnu )?agpl', 3)}|(?:gnu )?agpl)"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_LICENSE}", "gfdl", "(?:gnu )?gfdl(?: v?1 [123])?"),
    ("mpl-1.1", "mozilla", numbered(_MOZILLA, 1, 1), "mpl", numbered("mpl", 1, 1)),
    ("mpl-2.0", "mozilla", numbered(_MOZILLA, 2), "mpl", numbered("mpl", 2)),
    ("mpl", "mozilla", _MOZILLA, " mpl ", "mpl"),
    ("epl-1.0", "eclipse", numbered(_ECLIPSE, 1), "epl", numbered("epl", 1)),
    ("epl-2.0", "eclipse", numbered(_ECLIPSE, 2), "epl", numbered("epl", 2)),
    ("epl", "eclipse", _ECLIPSE, " epl ", "epl"),
    ("cddl-1.0", "common development", f"common development and distribution {_LICENSE}", "cddl", "cddl(?: v?1(?: [01])?)?"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}", " cpl", "cpl(?: v?1(?: 0)?)?"),
    ("eupl-1.2", "european union", f"european union public {_LICENSE}", "eupl", "eupl(?: v?1 2)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE}", "artistic", "artistic 2(?: 0)?"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}", "zlib", "zlib"),
    ("bsl-1.0", "boost", f"boost(?: software)? {_LICENSE}", " bsl ", "bsl 1 0"),
    ("unlicense", "unlicense", "the unlicense", "unlicense", "unlicense"),
    ("wtfpl", "what the f", f"do what the f[a-z]* you want to public {_LICENSE}", "wtfpl", "wtfpl"),
    ("ofl-1.1", "open font", f"(?:sil )?open font {_LICENSE}", " ofl", "(?:sil )?ofl(?: v?1 1)?"),
    ("psf-2.0", "python", f"python(?: software foundation)? {_LICENSE}", " psf ", "psf(?: 2 0)?"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}", "postgresql", "postgresql"),
    ("openssl", "openssl", f"openssl {_LICENSE}", "openssl", "openssl"),
    ("php-3.01", "php", f"php {_LICENSE}", "php", "php 3 01"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}", " ms pl", "ms pl"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}", " ms rl", "ms rl"),
    ("bsl-1.1", "business source", f"business source {_LICENSE}", "busl", "busl(?: 1 1)?"),
    ("sspl-1.0", "server side", f"server side public {_LICENSE}", "sspl", "sspl(?: v?1(?: 0)?)?"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE}", "elastic", "elastic 2 0"),
    ("odbl-1.0", "open database", f"open database {_LICENSE}", "odbl", "odbl(?: v?1 0)?"),
    ("cc0-1.0", "cc0", f"(?:creative commons cc0|cc0 1 0|cc0 {_LICENSE})", "cc0", "cc0(?: 1 0)?"),
    ("cc", "creative commons", f"creative commons {_LICENSE}", "creative commons", "creative commons"),
) + tuple(
    (label, "commons", f"creative ?commons (?:org licenses )?(?:{words}|{short}){edition}", " cc ", f"cc {short}{edition}")
    for edition in ("(?: v?[1-4] [05])?(?: international| unported| generic)?",)
    for label, words, short in (
        ("cc-by", "attribution", "by"),
        ("cc-by-sa", "attribution share ?alike", "by sa"),
        ("cc-by-nc", "attribution non ?commercial", "by nc"),
        ("cc-by-nd", "attribution no ?deriv[a-z]*", "by nd"),
        ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
        ("cc-by-nc-nd", "attribution non ?commercial no ?deriv[a-z]*", "by nc nd")))

# Notices that are known by their wording, not by a name.
WORDINGS = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("zlib", "warranty", r"this software is provided as is without any express or implied warranty"),
    ("gpl", "program is free", r"this program is free software you can redistribute it and or modify"),
    ("lgpl", "library is free", r"this library is free software you can redistribute it and or modify"),
    ("gpl-2.0", "gpl", numbered("(?:gnu )?gpl", 2)),
    ("gpl-3.0", "gpl", numbered("(?:gnu )?gpl", 3)),
    ("lgpl-2.1", "lgpl", numbered("(?:gnu )?lgpl", 2, 1)),
    ("lgpl-3.0", "lgpl", numbered("(?:gnu )?lgpl", 3)),
    ("public-domain", "the public domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential and", r"confidential and proprietary"),
)
_LEAD = ("(?:licen[cs]ed|released|distributed|available|published|provided|covered|governed|offered|modify it) (?:under|by) "
         "(?:either of )?(?:(?:a|an|the) )?(?:terms (?:and conditions )?of (?:(?:a|an|the) )?)?")


def build_rules() -> tuple[Rule, ...]:
    """The signature rules in order: five forms for every family, then the wordings.

    An identifier tag is surest, then a sentence that grants the license, then its name.
    """
    rules = []
    for label, keyword, name, short_keyword, short in FAMILIES:
        rules += [
            Rule(label, "spdx", f"spdx license identifier {short}", 5),
            Rule(label, keyword, f"{_LEAD}{name}(?: {_LICENSE})?", 4),
            Rule(label, short_keyword, f"{_LEAD}{short}(?: {_LICENSE})?", 4),
            Rule(label, keyword, f"{name}(?: {_LICENSE})?", 3),
            Rule(label, short_keyword, f"(?:licen[cs]e(?: is)? {short}|licen[cs]es {short}|{short} licen[cs]ed?)", 2)]
    return tuple(rules + [Rule(label, keyword, pattern, 1) for label, keyword, pattern in WORDINGS])


RULES = build_rules()
SUREST = 5  # the highest priority
_ORDERED = "array<struct<start:int,to:int,rank:int,label:string>>"
_DETECTION = "struct<start:int,end:int,label:string,priority:int>"


def word_line(text: Column) -> Column:
    """The words in lower case with one space before and after each; one space if there are none."""
    words = F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _count_spaces(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))


def word_spans(line: Column, pattern: str | Column) -> Column:
    """Matches of whole words as (start, end) in words from 0, the end exclusive."""
    bounded = F.concat(F.lit("(?<= )(?:"), F.lit(pattern), F.lit(")(?= )"))
    # Every word has one space before it, so spaces count the words up to a match.
    return F.transform(spans(line, bounded, measure=_count_spaces), lambda s: F.struct((s["start"] - 1).alias("start"), s["end"].alias("end")))


def keywords(line: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules' keywords that the text contains."""
    known = literal_array("word", [(k,) for k in sorted({r.keyword for r in rules})])
    return F.filter(F.transform(known, lambda k: k["word"]), lambda k: F.contains(line, k))


def detections(line: Column, present: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All detections of the rules whose keyword is `present`, rule by rule; two rules can give the same one."""
    table = literal_array("keyword,pattern,label,priority",
                          [(r.keyword, r.pattern, r.label, r.priority) for r in rules])
    tried = F.filter(table, lambda r: F.array_contains(present, r["keyword"]))
    return F.flatten(F.transform(tried, lambda r: F.transform(
        word_spans(line, r["pattern"]),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"),
                           r["priority"].alias("priority"))))).cast(f"array<{_DETECTION}>")


def suppress(found: Column) -> Column:
    """Drops detections inside another stretch of at least their priority.

    In order of start, then longest, then highest priority, a detection is
    dropped exactly if it ends no later than the farthest end so far among
    those of its priority or a higher one; `reach` has that end by priority, from 1.
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("to"), (-d["priority"]).alias("rank"), d["label"].alias("label"))))
    levels = F.array(*[F.lit(p) for p in range(1, SUREST + 1)])

    def left(rows: Column) -> Column:
        own = F.transform(rows, lambda d: F.transform(levels, lambda p: F.when(p <= -d["rank"], -d["to"]).otherwise(F.lit(0))))
        reach = running(own, "array<int>", lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y)), F.array(*[F.lit(0)] * SUREST))
        return let(reach, _ORDERED, lambda far: F.filter(rows, lambda d, i: (i == 0) | (
            -d["to"] > F.get(F.get(far, F.greatest(i - 1, F.lit(0))), -d["rank"] - 1))))

    kept = F.when(F.size(found) > 0, let(ordered, _ORDERED, left)).otherwise(F.array().cast(_ORDERED))
    return F.transform(kept, lambda d: F.struct(d["start"].alias("start"), (-d["to"]).alias("end"),
                                                d["label"].alias("label"), (-d["rank"]).alias("priority")))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`doc_id`, `n_words`, the `base` phrases as (start, label) and the `licenses` that remain."""
    lined = docs.select("doc_id", word_line(F.col("text")).alias("line"))
    line = F.col("line")
    phrases = literal_array("phrase,label", list(BASE_PHRASES.items()))
    base = F.flatten(F.transform(phrases, lambda p: F.transform(
        word_spans(line, p["phrase"]), lambda s: F.struct(s["start"].alias("start"), p["label"].alias("label")))))
    none = lambda kind: F.array().cast(f"array<{kind}>")
    # In two steps, because Spark resolves no more than some hundred nested functions at once.
    found = lined.select(
        "doc_id", (_count_spaces(line) - 1).cast("long").alias("n_words"),
        F.when(F.contains(line, F.lit(" license ")), base).otherwise(none("struct<start:int,label:string>")).alias("base"),
        let(keywords(line, rules), f"array<{_DETECTION}>", lambda present: F.when(
            F.size(present) > 0, detections(line, present, rules)).otherwise(none(_DETECTION))).alias("licenses"))
    return found.withColumn("licenses", suppress(F.col("licenses")).cast(f"array<{_DETECTION}>"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document; the score grows with the surest detection."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = lambda *c: F.array_join(F.sort_array(F.array_distinct(F.concat(*c))), ",")
    base, more = F.transform("base", lambda b: b["label"]), F.transform("licenses", lambda d: d["label"])
    sure = F.coalesce(F.array_max(F.transform("licenses", lambda d: d["priority"])), F.lit(0)) / 5.0
    starts = F.transform("base", lambda b: b["start"])
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(base, more).alias("labels"),
        F.greatest(sure, F.when(F.size("base") > 0, F.lit(0.5)).otherwise(F.lit(0.0))).alias("score"))
