"""Personal data replaced by surrogates that keep type, format and identity.

E-mail addresses, phone and card numbers, IP addresses, access keys and passwords
are found by one pattern.  Names are learnt after a form of address; then every
capitalised mention of them in the same text counts.  Every distinct value gets a replacement derived from a secret key: letters stay letters and
digits digits, card numbers keep their check-digit status, names keep gender,
script and case.  The same value gets the same surrogate everywhere.  All
surrogates are then checked against each other and against the real values;
a value whose surrogate is taken derives the next one, until all are distinct.

Only the found values are shuffled, and only documents with a find meet their
replacements again; all steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.llm.tables import read_table, stored

#: Forms of address for men and for women, in Latin and Cyrillic script.
MEN = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")

_TITLE = "|".join(MEN + WOMEN)
_NAME = r"\p{Lu}[\p{L}\p{M}'’-]++"
#: One or two names after a form of address.  Groups: the form, the first and the second name.
ADDRESSED = (rf"(?=[{''.join(sorted({title[0] for title in MEN + WOMEN}))}])(?<![\p{{L}}\p{{M}}])({_TITLE})\.? "
             rf"({_NAME})(?: (?!(?:{_TITLE})\.? )({_NAME}))?")
#: What stands between the word that introduces a secret and the secret.
_ASSIGNED = r"[\"']? ?[=:] ?"
#: A letter of a word; "MyToken = " ends the word before the secret's introduction.
_LETTER = rf"(?:(?!AKIA|(?i:token|password){_ASSIGNED})[\p{{L}}\p{{M}}])"
#: A word that can be a name or a part of one: "Jean", "Pierre" and "un" in "Jean-Pierre" and
#: "Jong-un", but not the end of "Smith's" or "Smith'll".
WORD = (rf"(?<![\p{{L}}\p{{M}}])(?:\p{{Lu}}{_LETTER}++|(?<=[\p{{L}}\p{{M}}]-){_LETTER}{{2,}}+"
        rf"|(?<=[\p{{L}}\p{{M}}]['’]){_LETTER}{{3,}}+)")
#: A secret in quotes reaches to the closing one and may hold spaces.
_QUOTED = r"""\"(?:[^\"\\\n]|\\.){6,}+(?=\")|'(?:[^'\\\n]|\\.){6,}+(?=')"""
#: Letters and digits of any script, also those written with combining marks.
_WORDLIKE = r"\p{L}\p{M}\p{N}_"
#: One alternative per kind of value.  Each begins with what few places in a text can
#: match, and no run of letters is read twice.
PATTERN = "|".join([
    r"(?=[\d(+])(?:"
    r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
    r"|(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
    r"|(?<![\w+])(?:(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\))[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{4}(?!\d)"
    r"|(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d|0\d)(?:[ .-]\d{2}){4}(?!\d))",
    r"AKIA[0-9A-Z]{16}\b",
    rf"(?i:password){_ASSIGNED}(?:{_QUOTED}|[\"']?(?:[^\s\"']|(?<=\w)[\"'](?=\w)){{6,}}+)",
    rf"(?i:token){_ASSIGNED}[\"']?(?:[\w~+/=-]|[.:%](?=\w)){{16,}}+",
    rf"[{_WORDLIKE}.+-](?<![{_WORDLIKE}.+-]{{2}})[{_WORDLIKE}.+-]{{0,63}}+@(?:[{_WORDLIKE}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}(?![{_WORDLIKE}])",
])
#: A character or word that every value has in it; most texts have none, and are done
#: after this quick look.
TRIGGER = "[0-9@=:]|AKIA"
#: How often a secret looks for a free surrogate of its own shape.  Where most short numbers are
#: taken, it then gets one of letters and digits.
SHAPED_ATTEMPTS = 8
#: What stays of a secret: the word that introduces it.
_SECRET_START = rf"^(?:AKIA|(?i:password|token){_ASSIGNED}[\"']?)"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _kind(value: Column) -> Column:
    """The kind of a value; null for a word, which is a name only if its text says so, and for
    sixteen digits in a row whose check digit is wrong."""
    return (F.when(value.rlike(rf"^(?i:password|token){_ASSIGNED}"), "secret")
            .when(value.contains("@"), "email")
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(value.rlike(r"^\d{16}$") & ~F.call_function("luhn_check", value), F.lit(None))
            .when(value.rlike(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$"), "card")
            .when(value.rlike(r"^\+?[\d ().-]+$"), "phone")
            .when(~value.rlike(r"^AKIA[0-9A-Z]{16}$"), F.lit(None)).otherwise("secret"))


def _identity(kind: Column, value: Column) -> Column:
    """What makes two spellings the same value: digits of numbers, letters in lower case."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", ""))
            .when(kind.isin("secret", "ip"), value).otherwise(F.lower(value)))


def _has_names(text: Column) -> Column:
    return text.rlike(ADDRESSED)


def _pattern(text: Column) -> Column:
    """What to look for in a text: words matter only where people are addressed."""
    return F.when(_has_names(text), f"{PATTERN}|{WORD}").otherwise(PATTERN)


def found_values(text: Column) -> Column:
    """The personal values and possible names of a text in order, each with ``kind``,
    ``identity`` and ``value``."""
    return F.transform(F.regexp_extract_all(text, _pattern(text), F.lit(0)), lambda value: _let(
        _kind(value), lambda kind: F.struct(kind.alias("kind"), _identity(kind, value).alias("identity"),
                                            value.alias("value"))))


def addressed_names(text: Column) -> Column:
    """The words of all names after a form of address, in order, each with ``kind`` and ``identity``."""
    titles, firsts, seconds = (F.regexp_extract_all(text, F.lit(ADDRESSED), F.lit(group)) for group in (1, 2, 3))

    def parts(name: Column, kind: Column) -> Column:
        return F.transform(F.regexp_extract_all(name, F.lit(WORD), F.lit(0)),
                           lambda part: F.struct(kind.alias("kind"), F.lower(part).alias("identity")))

    def words(x: Column) -> Column:
        gender = F.when(x["title"].isin(*MEN), " man").otherwise(" woman")
        role = F.when(x["second"] != "", "given").otherwise("family")
        return F.concat(parts(x["first"], F.concat(role, gender)), parts(x["second"], F.concat(F.lit("family"), gender)))
    zipped = F.arrays_zip(titles.alias("title"), firsts.alias("first"), seconds.alias("second"))
    return F.when(_has_names(text), F.flatten(F.transform(zipped, words)))


def _values_in_texts(docs: DataFrame) -> DataFrame:
    """(digest, place, kind, identity, value) for every distinct text of ``docs``.

    A name has the kind of its first address in the text, so all its mentions there
    agree.  Words that are no names have no kind.
    """
    texts = stored(docs.select(F.md5("text").alias("digest"), "text")
                   .groupBy("digest").agg(F.first("text").alias("text"))
                   .select("digest", found_values(F.col("text")).alias("values"),
                           addressed_names(F.col("text")).alias("names")), "personal-values")
    found = texts.select("digest", F.posexplode("values").alias("place", "found")).select("digest", "place", "found.*")
    names = texts.select("digest", F.posexplode("names").alias("at", "name")) \
        .groupBy("digest", "name.identity").agg(F.min_by("name.kind", "at").alias("kind"))
    words = found.where("kind is null").drop("kind").join(names, ["digest", "identity"], "left")
    return stored(found.where("kind is not null").unionByName(words), "personal-values")


def _keyed_hex(key: str, *parts: Column) -> Column:
    """256 hexadecimal digits that depend on the key and all parts."""
    seed = F.concat_ws("\x1f", F.lit(key), *[part.cast("string") for part in parts])
    return F.concat(F.sha2(F.concat(F.lit("a"), seed), 512), F.sha2(F.concat(F.lit("b"), seed), 512))


def _byte(stream: Column, i: Column) -> Column:
    return F.conv(F.substring(stream, F.pmod(i, F.lit(128)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _any_shape(value: Column, stream: Column) -> Column:
    """A letter or digit for each letter and digit."""
    signs = F.lit("abcdefghijklmnopqrstuvwxyz0123456789")
    return F.array_join(F.transform(F.split(value, ""), lambda char, i: F.when(
        char.rlike(r"[\p{L}0-9]"), F.substring(signs, F.pmod(_byte(stream, i), F.lit(36)) + 1, F.lit(1))).otherwise(char)), "")


def _same_shape(value: Column, stream: Column) -> Column:
    """Letters for letters and digits for digits; hexadecimal text stays hexadecimal."""
    def other(char: Column, i: Column, letters: Column) -> Column:
        byte = _byte(stream, i)
        return (F.when(char.rlike("[0-9]"), F.pmod(byte, F.lit(10)).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.char(F.pmod(byte, letters) + 65))
                .when(char.rlike(r"\p{L}"), F.char(F.pmod(byte, letters) + 97)).otherwise(char))
    return _let(value, lambda whole: _let(
        F.when(whole.rlike("^[0-9a-f]+$"), 6).otherwise(26), lambda letters: F.array_join(
            F.transform(F.split(whole, ""), lambda char, i: other(char, i, letters)), "")))


def _name(identity: Column, kind: Column, stream: Column) -> Column:
    """A made-up name of three or four syllables in the script and gender of the original."""
    cyrillic = identity.rlike(r"\p{IsCyrillic}")

    def syllables(consonants: str, vowels: str) -> Column:
        return F.concat(*[F.translate(F.substring(stream, i, 1), "0123456789abcdef",
                                      consonants if i % 2 else vowels) for i in range(1, 8)])
    woman, family = kind.endswith("woman"), kind.startswith("family")
    latin_end = F.when(family, "er").when(woman, "a").otherwise("o")
    cyrillic_end = F.when(family & woman, "ова").when(family, "ов").when(woman, "а").otherwise("ий")
    return F.when(cyrillic, F.concat(syllables("бвгдзклмнпрстфхж", "аеиоуаеиоуаеиоуа"), cyrillic_end)) \
        .otherwise(F.concat(syllables("bcdfghjklmnprstv", "aeiouaeiouaeioua"), latin_end))


def _card(identity: Column, stream: Column) -> Column:
    """The first digit stays, and so does whether the check digit is right."""
    head = F.concat(F.substring(identity, 1, 1), F.substring(_same_shape(identity, stream), 2, 14))
    ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.pmod(
        d + _byte(stream, F.lit(20)), F.lit(10)).cast("string"))
    valid = F.call_function("luhn_check", identity)
    return _let(head, lambda h: F.concat(h, F.filter(
        ends, lambda d: F.call_function("luhn_check", F.concat(h, d)) == valid)[0]))


def surrogate(key: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """The replacement of a value, in the form of its identity."""
    def of(stream: Column) -> Column:
        host = F.substring(_keyed_hex(key, F.substring_index(identity, "@", -1)), 1, 10)
        octets = F.transform(F.sequence(F.lit(0), F.lit(3)),
                             lambda i: (F.pmod(_byte(stream, i), F.lit(222)) + 1).cast("string"))
        return (F.when(kind == "email", F.concat(_same_shape(F.substring_index(identity, "@", 1), stream),
                                                 F.lit("@"), host, F.lit(".example")))
                .when(kind == "ip", F.array_join(octets, "."))
                .when(kind == "card", _card(identity, stream))
                .when(kind == "phone", _same_shape(identity, stream))
                .when(kind == "secret", F.concat(F.regexp_extract(identity, _SECRET_START, 0), _let(
                    F.regexp_replace(identity, _SECRET_START, ""), lambda secret: F.when(
                        attempt < SHAPED_ATTEMPTS, _same_shape(secret, stream)).otherwise(_any_shape(secret, stream)))))
                .otherwise(_name(identity, kind, stream)))
    return _let(_keyed_hex(key, kind, identity, attempt), of)


def distinct_surrogates(values: DataFrame, key: str, rounds: int = 64) -> DataFrame:
    """(kind, identity, surrogate): no surrogate occurs twice or equals a real value.

    ``values`` holds distinct ``kind`` and ``identity``.  Of several values with one
    surrogate, the earliest attempt and then the smallest value keeps it.
    """
    kind, identity = F.col("kind"), F.col("identity")
    state = values.withColumn("attempt", F.lit(0))
    for _ in range(rounds):
        state = stored(state.withColumn("surrogate", surrogate(key, kind, identity, F.col("attempt"))),
                       "surrogates")
        claims = state.select("surrogate", F.struct("attempt", "identity", "kind").alias("claim")).union(
            state.select(identity, F.struct(F.lit(-1).alias("attempt"), "identity", "kind")))
        taken = claims.groupBy("surrogate").agg(F.min("claim").alias("owner"), F.count("*").alias("claims")) \
            .where("claims > 1")
        checked = state.join(taken, "surrogate", "left").withColumn(
            "lost", F.coalesce(F.col("owner") != F.struct("attempt", "identity", "kind"), F.lit(False)))
        if checked.where("lost").isEmpty():
            return state.drop("attempt")
        state = checked.select("kind", "identity", (F.col("attempt") + F.col("lost").cast("int")).alias("attempt"))
    raise ValueError(f"no distinct surrogates after {rounds} attempts: too many values for their format")


def _in_format(kind: Column, value: Column, replacement: Column) -> Column:
    """The surrogate in the original's punctuation or case."""
    def digit(state: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substring(replacement, state["at"], F.lit(1)))
                     .otherwise(char)).alias("text"),
            (state["at"] + is_digit.cast("int")).alias("at"))
    punctuated = F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
                             digit, lambda state: state["text"])
    person = kind.rlike("^(given|family) ")
    return (F.when(kind.isin("phone", "card"), punctuated)
            .when(person & (value == F.upper(value)), F.upper(replacement))
            .when(person, F.initcap(replacement)).otherwise(replacement))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``; all other columns stay.

    Null, empty and other texts without personal data stay as they are.  Exact
    copies of a text look up their surrogates once.  Texts are read whole.
    """
    has_values = F.coalesce(F.col("text").rlike(TRIGGER) & F.col("text").rlike(PATTERN) | _has_names(F.col("text")),
                            F.lit(False))
    found = _values_in_texts(docs.where(has_values))
    personal = found.where("kind is not null")
    names = distinct_surrogates(personal.select("kind", "identity").distinct(), key)
    replaced = personal.join(names, ["kind", "identity"]).select("digest", "place", _in_format(
        F.col("kind"), F.col("value"), F.col("surrogate")).alias("replacement")) \
        .union(found.where("kind is null").select("digest", "place", "value"))
    by_text = replaced.groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("place", "replacement"))).alias("replacements"))
    between = F.split("document.text", _pattern(F.col("document.text")), -1)
    text = F.array_join(F.flatten(F.zip_with(
        between, "replacements", lambda part, new: F.array(part, F.coalesce(new["replacement"], F.lit(""))))), "")
    changed = docs.where(has_values).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                                            F.md5("text").alias("digest")) \
        .join(by_text, "digest") \
        .select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`").alias(c) for c in docs.columns])
    return docs.where(~has_values).union(changed)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their personal data replaced under a fixed key."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key="corpus")
