"""Replace personal data in texts by surrogates that look alike.

E-mail addresses, phone and other personal numbers, bank cards, IP addresses, secrets and names
after a title are found by one pattern.  Every entity gets a replacement of its own kind: digits
for digits in the same format (or a longer one once that is used up), a card number that passes its check, a name of the same gender and
script.  Replacements follow from a secret key, so an entity is replaced alike in all documents and
reruns, and can't be found again without the key.

Two entities must not get the same replacement, nor one that is somebody's real data.  All different
entities are therefore compared once, and those that clash draw again.  Texts are never shuffled for
that: each is rebuilt where it is, and a document that holds redrawn entities looks them up.

All of it runs as DataFrame operations.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import look_up, table, with_results
from salesmart.operators.materialize import materialize

#: Titles that announce the name of a person, by gender ("n" for both).
TITLES = {"f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа", "m": "Mr|Herr|Monsieur|Señor|Sr|Господин|господин", "n": "Dr|Prof"}
_TITLE = "|".join(TITLES.values())
_NAME = r"\p{Lu}[\p{L}'’-]++"
#: What a secret's value follows: a keyword, with or without more words joined to it, and = or :.
SECRET_NAME = r"(?i:token|secret|passwd|password|api[_-]?key)(?:[_-][A-Za-z0-9_-]{0,100}+)?[\"']?\s{0,3}[=:]\s{0,3}"
_BARE = r"[^\s\"'&<>]"
#: A value without quotes follows = at once, has a digit or is long; others are words of a sentence or names in code.
SECRET = (rf"{SECRET_NAME}(?:\"[^\"\n]{{8,}}+\"|'[^'\n]{{8,}}+'"
          rf"|(?:(?<==)|(?={_BARE}{{0,40}}\d|{_BARE}{{41}})){_BARE}{{7,}}[^\s\"'&<>.,;:!?)\]}}])")
PERSON = rf"(?:{_TITLE})\.? {_NAME}(?: {_NAME}){{0,2}}"
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?:{_BYTE}\.){{3}}{_BYTE}(?!\.?\w)"
CARD = r"\d(?:[ -]?\d){12,18}(?![ -]?\d|\w)"
#: After + a phone number has eight digits at least (written out, as a look back must have a greatest length).
_EIGHT = r"(?<=\d" + 7 * r"[ .()-]{0,3}\d" + ")"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)" + _EIGHT + r"|(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\w-])"
SOCIAL = r"\d{3}-\d{2}-\d{4}(?![\w-])"
#: An entity begins at the start of a word, a secret also after _ as in access_token.  A look at its
#: first character spares most words the rest.
ENTITY = (rf"(?<![\p{{L}}\p{{N}}])(?:(?=[tspaTSPA]){SECRET}|(?<!_)(?:(?=[MFSHDPГг]){PERSON}|{EMAIL}"
          rf"|(?=[\d+(])(?<![.+-])(?:{ADDRESS}|{SOCIAL}|{PHONE}|{CARD})))")
#: Syllables of made-up names, and how given names end, by script and gender.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vo".split(),
             "cyrillic": "ба бе бо да де до за зе ка ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то ва ве во".split()}
ENDINGS = {"latin": {"f": "lina", "m": "rius", "n": "rin", "surname": "nsen"},
           "cyrillic": {"f": "лина", "m": "мир", "n": "рин", "surname": "ренко"}}
#: Draws in an entity's own format.  Its free replacements may have run out then, so each further draw
#: is from a larger space: a digit, letter or syllable longer, or an IPv6 address.
DRAWS_IN_FORMAT = 8


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_check(digits: Column) -> Column:
    """Whether the last digit of a card number is its check digit."""
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_number(found: Column) -> Column:
    return found.rlike(r"^[+(\d]") & ~F.contains(found, F.lit("@"))


def _is_secret(found: Column) -> Column:
    return found.rlike(f"^{SECRET_NAME}")


def parts(found: Column) -> Column:
    """The entities of a found text, as "kind:value" in a spelling that all their formats share.

    A name has one entity per word, so that "Mrs Ann Lee" and "Mr Lee" keep a surname in common.  A
    long number that isn't a card's has none.
    """
    words = F.slice(F.split(found, " "), 2, 9)
    gender = F.when(found.rlike(f"^(?:{TITLES['f']})[. ]"), "f").when(found.rlike(f"^(?:{TITLES['m']})[. ]"), "m").otherwise("n")
    names = F.transform(words, lambda w, i: F.concat(F.when(i == F.size(words) - 1, "surname").otherwise(gender), F.lit(":"), F.lower(w)))
    numbers = _digits(found)
    plain = F.length(numbers) >= 13
    return (F.when(F.contains(found, F.lit("@")) & ~_is_secret(found), F.array(F.concat(F.lit("email:"), F.lower(found))))
            .when(_is_secret(found), F.array(F.concat(F.lit("secret:"), F.regexp_replace(found, f"^{SECRET_NAME}[\"']?|[\"']$", ""))))
            .when(~_is_number(found), names)
            .when(found.rlike(f"^{ADDRESS}$"), F.array(F.concat(F.lit("address:"), found)))
            .when(found.startswith("+"), F.array(F.concat(F.lit("phone:"), numbers)))
            .when(~plain, F.array(F.concat(F.lit("number:"), numbers)))
            .when(passes_check(numbers), F.array(F.concat(F.lit("card:"), numbers)))
            .otherwise(F.array().cast("array<string>")))


def surrogate(part: Column, draw: Column, key: str) -> Column:
    """The replacement of an entity ("kind:value") at its draw-th draw, in the common spelling."""
    kind, value = F.substring_index(part, ":", 1), F.regexp_replace(part, "^[a-z]+:", "")
    seed = F.sha2(F.concat_ws("|", F.lit(key), part, draw.cast("string")), 256)
    longer = F.greatest(F.lit(0), draw - (DRAWS_IN_FORMAT - 1))

    def pick(i, count: int) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(count)).cast("int")

    def letter(i: Column, alphabet: str) -> Column:
        return F.substring(F.lit(alphabet), pick(i, len(alphabet)) + 1, F.lit(1))

    def alike(text: Column) -> Column:
        """Every letter and digit gives way to one of its kind; hexadecimal text stays so."""
        hexadecimal = text.rlike("^[0-9a-f]+$")
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(hexadecimal, letter(i, "0123456789abcdef"))
                                        .when(c.rlike(r"\d"), pick(i, 10).cast("string"))
                                        .when(c.rlike(r"\p{IsCyrillic}"), letter(i, "абвгдежзиклмнопрстуфхцчшэюя"))
                                        .when(c.rlike(r"\p{Lu}"), letter(i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                                        .when(c.rlike(r"\p{L}"), letter(i, "abcdefghijklmnopqrstuvwxyz")).otherwise(c)), "")

    def name(script: str) -> Column:
        syllables = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        ending = F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair])
        drawn = F.transform(F.sequence(F.lit(0), longer + 3), lambda i: F.get(syllables, pick(i, len(SYLLABLES[script]))))
        return F.concat(F.array_join(drawn, ""), F.element_at(ending, kind))

    def number(kept: int, length: Column) -> Column:
        drawn = F.array_join(F.transform(F.sequence(F.lit(1), length), lambda i: pick(i, 10).cast("string")), "")
        return F.concat(F.substring(value, 1, kept), F.substring(drawn, F.lit(kept + 1), length - kept))

    user, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    host = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), 1, 10), "0123456789", "ghijklmnop")
    base = number(1, F.length(value) - 1 + longer)
    checked = F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(base, d.cast("string"))), passes_check), 1)
    address = F.concat_ws(".", 240 + pick(0, 15), pick(1, 256), pick(2, 256), 1 + pick(3, 254))  # a range that no host has
    address = F.when(longer == 0, address).otherwise(  # nor this one
        F.concat(F.lit("2001:db8:"), F.regexp_replace(F.substring(seed, 1, 24), "(.{4})(?!$)", "$1:")))
    return (F.when(kind == "email", F.concat(alike(F.rpad(user, F.greatest(F.length(user), F.lit(8)) + longer, "x")), F.lit("@"), host, F.lit(".example")))
            .when(kind == "secret", alike(F.rpad(value, F.length(value) + longer, "a"))).when(kind == "card", checked).when(kind == "address", address)
            .when(kind == "phone", number(2, F.length(value) + longer)).when(kind == "number", number(0, F.length(value) + longer))
            .when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))


def in_format(found: Column, drawn: Column) -> Column:
    """Write the replacements of a found text's entities in the format of that text."""
    first = F.get(drawn, F.lit(0))
    digits = F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(
        first, F.length(_digits(F.substring(found, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")
    digits = F.concat(digits, F.substring(first, F.length(_digits(found)) + 1, F.length(first)))  # those of a longer number
    upper = (found == F.upper(found)) & (found != F.lower(found))
    words = F.concat_ws(" ", F.substring_index(found, " ", 1), F.array_join(F.transform(drawn, lambda w: F.initcap(w)), " "))
    return (F.when(F.size(drawn) == 0, found)
            .when(_is_secret(found), F.concat(F.regexp_extract(found, f"^{SECRET_NAME}[\"']?", 0), first, F.regexp_extract(found, "[\"']?$", 0)))
            .when(F.contains(found, F.lit("@")), F.when(upper, F.upper(first)).otherwise(first))
            .when(~_is_number(found), F.when(upper, F.upper(words)).otherwise(words))
            .when(found.rlike(f"^{ADDRESS}$"), first).otherwise(digits))


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """(part, draw) of the entities whose first replacement was taken or is real data.

    entities: (part), all different.  In each round one entity at most keeps a contested
    replacement, and the others draw again, in the end from spaces that grow with every round.
    """
    drawn = entities.select("part", F.lit(0).alias("draw"))
    while True:
        real = entities.select(F.regexp_replace("part", "^[a-z]+:", "").alias("value"), F.lit(None).cast("string").alias("part"), F.lit(-1).alias("draw"))
        claims = real.union(drawn.select(surrogate(F.col("part"), F.col("draw"), key).alias("value"), "part", "draw"))
        # real data come first, then the entities that have drawn least
        turn = F.row_number().over(Window.partitionBy("value").orderBy("draw", "part"))
        drawn = materialize(claims.withColumn("turn", turn).where("part is not null").select(
            "part", (F.col("draw") + (F.col("turn") > 1).cast("int")).alias("draw"), (F.col("turn") > 1).alias("again")))
        if drawn.where("again").isEmpty():
            return drawn.where("draw > 0").select("part", "draw")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in `text_col`; all other columns stay as they are.

    key: a secret; the same one gives the same replacements as long as the entities are the same.
    Adds `entities`, the number of entities replaced in the text (an input column of that name is
    replaced).  Null texts stay null, and texts without personal data stay as they are, long numbers
    without a valid check digit among them.  Repeated rows are rewritten alike; an empty table gives
    an empty result.
    """
    found = F.regexp_extract_all(F.col("_op_text"), F.lit(ENTITY), F.lit(0))
    marked = docs.withColumn("_op_text", F.col(text_col)).withColumn("_op_found", F.coalesce(found, F.array().cast("array<string>")))
    name = F.when(F.size("_op_found") > 0, F.sha2(F.to_json("_op_found"), 256))

    groups = materialize(marked.where(F.size("_op_found") > 0).select(name.alias("_op_name"), F.col("_op_found").alias("found")).distinct())
    members = groups.select("_op_name", F.explode(F.flatten(F.transform("found", parts))).alias("part"))
    again = redrawn(materialize(members.select("part").distinct()), key)
    draws = materialize(members.join(again, "part").groupBy("_op_name").agg(
        F.map_from_entries(F.collect_set(F.struct("part", "draw"))).alias("_op_draws")))

    ready = look_up(marked.withColumn("_op_name", name), draws, "_op_name")
    drawn = F.transform("_op_found", lambda x: F.transform(
        parts(x), lambda p: surrogate(p, F.coalesce(F.element_at("_op_draws", p), F.lit(0)), key)))
    between = F.split("_op_text", ENTITY, -1)
    written = F.zip_with("_op_found", drawn, in_format)
    text = F.array_join(F.zip_with(between, written, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    some = F.size("_op_found") > 0
    count = F.when(some, F.size(F.filter("_op_found", lambda x: F.size(parts(x)) > 0))).otherwise(0)
    order = [*docs.columns, *([] if "entities" in docs.columns else ["entities"])]
    return with_results(ready, {text_col: F.when(some, text).otherwise(F.col("_op_text")), "entities": count}).select(
        *[F.col(f"`{c}`") for c in order])


def secret_key(spark) -> str:
    """The session's spark.salesmart.surrogateKey, or a new random key where it is not set."""
    return spark.conf.get("spark.salesmart.surrogateKey", None) or secrets.token_hex(32)


def documents_without_personal_data(spark, sf_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates in place of personal data, by `key` or the session's key."""
    return replace_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text"), key or secret_key(spark))
