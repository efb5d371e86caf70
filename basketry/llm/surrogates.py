"""Personal data replaced by surrogates of the same kind, always the same ones.

Mail addresses, phone and card numbers, network addresses, keys and titled names
are found by patterns.  Each distinct value gets one surrogate from a keyed
digest: digits for digits and letters for letters, in the same layout and case,
country codes kept, valid octets for addresses and check digits for cards.

Names are replaced word by word, in the script of the word and, for first names, with
an ending of the gender of the title.  A text in which somebody is named with a title
has these words replaced wherever they stand, so "John Smith" goes as "Mr. Smith" did.

Whoever lacks the secret cannot retrace surrogates.  Two values never share one, and
no surrogate is a value that the texts hold: such clashes are found over the whole
table and drawn again.  So who is who stays clear within and across texts.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.shared import any_columns, read_table, stored, with_row_key

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Calling codes of countries: 1 and 7, those of two digits, else three.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Titles by gender; a name is the run of capitalised words after one, with particles between them.
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|Don|Signor|Господин|г-н"
FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Doña|Signora|Госпожа|г-жа"

#: Patterns of each kind, the first that matches at a place counts.
PATTERNS = {
    "mail": r"(?<![\w.+%-])[\p{L}\p{N}._+%-]{1,64}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}(?![\p{L}\p{N}])",
    "key": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "phone": (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
              r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"),
    "card": r"(?<![\p{N}.+-])\d(?:[ -]?\d){12,18}(?!\d)",
    "citizen": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
WORD = r"(?<![\p{L}\p{M}\p{N}])\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
_PARTICLES = r"(?: (?:de|del|der|den|di|da|do|dos|du|la|le|van|von|zu|al|el|bin|y))*+"
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{MALE}|{FEMALE})\.?(?:{_PARTICLES} {WORD})++"

#: Syllables of invented names, by script.
_SYLLABLES = {
    "latin": "ba be bi da de do fa fe ga ka ke la le li lo ma me mi na ne no pa ra re ri ro sa se ta te ti va ve".split(),
    "cyrillic": "ба бе ви да де до за ка ла ле ли ло ма ме ми на не но па ра ре ри ро са се та те ти ва ве".split(),
    "greek": "βα βε γα δα δε δο ζα κα λα λε λι λο μα με μι να νε νο πα ρα ρε ρι ρο σα σε τα τε τι φα φε".split(),
    "armenian": "բա բե դա դե դո զա կա լա լե լի լո մա մե մի նա նե նո պա ռա ռե ռի ռո սա սե տա տե տի վա վե".split(),
}
_ENDINGS = {"latin": ("na", "ron"), "cyrillic": ("на", "рон"), "greek": ("να", "ρον"), "armenian": ("նա", "ռոն")}


def _kind(value: Column) -> Column:
    """Which pattern a found value is of."""
    out = F.lit("address")
    for kind in ("citizen", "card", "phone", "key", "mail"):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(out)
    return out


def _parts(value: Column, kind: Column) -> tuple[Column, Column]:
    """What stays in front (country code) and behind (top-level domain)."""
    front = F.when(kind == "phone", F.regexp_extract(value, rf"^\+{_COUNTRY}", 0)).otherwise("")
    return front, F.when(kind == "mail", F.regexp_extract(value, r"\.\p{L}+$", 0)).otherwise("")


def _identity(value: Column, kind: Column) -> Column:
    """What makes two spellings one value: letters and digits without case and layout."""
    front, back = _parts(value, kind)
    body = F.lower(F.substring(value, F.length(front) + 1, F.length(value) - F.length(front) - F.length(back)))
    bare = F.regexp_replace(body, r"[^\p{L}\p{N}]", "")
    return (F.when(kind == "address", value)
            .when(kind == "mail", F.concat(F.regexp_replace(body, r"[^\p{L}\p{N}@]", ""), back)).otherwise(bare))


def _draw(kind: Column, identity: Column, secret: str, turn: int) -> Column:
    """A surrogate for an identity; every turn gives another.

    From the fourth turn on mail addresses grow by a letter each turn: there are more
    short ones in use than letters of their length can tell apart.
    """
    seed = F.sha2(F.concat_ws("\x1f", F.lit(secret), kind, identity, F.lit(str(turn))), 256)
    letters = F.when(kind == "key", 6).otherwise(26)

    def number(i: Column, below: int) -> Column:
        return F.pmod(F.xxhash64(seed, i), F.lit(below)).cast("int")

    body = F.when(kind == "mail", F.regexp_replace(identity, r"\.\p{L}+$", "")).otherwise(identity)

    def other(c: Column, i: Column) -> Column:
        digit = F.when(i == 0, number(i, 9) + 1).otherwise(number(i, 10)).cast("string")
        letter = F.char(F.lit(97) + F.pmod(F.xxhash64(seed, i), letters))
        return F.when(c.rlike(r"\p{N}"), digit).when(c == "@", c).otherwise(letter)

    code = F.array_join(F.transform(F.split(body, r"(?!^)(?!$)"), other), "")
    added = [F.char(F.lit(97) + number(F.lit(-n), 26)) for n in range(1, turn - 1)]
    code = (F.when(kind == "mail", F.concat(*added, code))
            .when((kind == "card") & (F.length(code) >= 13), _with_check_digit(code)).otherwise(code))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (number(i, 254) + 1).cast("string")), ".")
    return F.when(kind == "address", octets).when(kind == "name", _name(identity, secret, turn)).otherwise(code)


def _with_check_digit(digits: Column) -> Column:
    """The digits with the last one set so that their weighted sum is a multiple of ten, as card numbers have it."""
    front = F.substring(digits, F.lit(1), F.length(digits) - 1)

    def weighted(c: Column, i: Column) -> Column:
        double = c.cast("int") * 2
        return F.when(i % 2 == 1, c.cast("int")).otherwise(F.when(double > 9, double - 9).otherwise(double))

    total = F.aggregate(F.transform(F.split(F.reverse(front), r"(?!^)(?!$)"), weighted), F.lit(0), lambda a, x: a + x)
    return F.concat(front, F.pmod(-total, F.lit(10)).cast("string"))


def _name(identity: Column, secret: str, turn: int) -> Column:
    """An invented word of a name for ``f``, ``m`` or ``n`` (neither: a family name) and the word it replaces."""
    gender, word = F.substring(identity, 1, 1), F.substring(identity, 3, 1_000)
    seed = F.sha2(F.concat_ws("\x1f", F.lit(secret), identity, F.lit(str(turn))), 256)

    def made(script: str) -> Column:
        syllables, (female, male) = F.array(*map(F.lit, _SYLLABLES[script])), _ENDINGS[script]
        drawn = [F.get(syllables, F.pmod(F.xxhash64(seed, F.lit(n)), F.lit(len(_SYLLABLES[script]))).cast("int"))
                 for n in range(3 + turn)]
        return F.concat(*drawn, F.when(gender == "f", female).when(gender == "m", male).otherwise(""))

    out = made("latin")
    for script in ("cyrillic", "greek", "armenian"):
        out = F.when(word.rlike(rf"\p{{Is{script.capitalize()}}}"), made(script)).otherwise(out)
    return F.initcap(out)


def _laid_out(value: Column, kind: Column, drawn: Column) -> Column:
    """A surrogate in the layout and case of the value it replaces."""
    front, back = _parts(value, kind)
    body = F.substring(value, F.length(front) + 1, F.length(value) - F.length(front) - F.length(back))
    bare = F.regexp_replace(drawn, "@", "")
    added = F.when(kind == "mail", F.length(bare) - F.length(F.regexp_replace(body, r"[^\p{L}\p{N}]", ""))).otherwise(0)

    def place(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(body, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        new = F.substring(bare, before + added, F.lit(1))
        return F.when(~c.rlike(r"[\p{L}\p{N}]"), c).when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    same = F.array_join(F.transform(F.split(body, r"(?!^)(?!$)"), place), "")
    return F.concat(front, F.when(kind == "address", drawn)
                    .otherwise(F.concat(F.substring(bare, F.lit(1), added), same)), back)


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def name_words(keyed: DataFrame) -> DataFrame:
    """Words of the titled names in each text: row_key, word in small letters and identity.

    A first name has the gender of its title, a last word none.  A word that is a first
    name of one gender anywhere counts as that everywhere.
    """
    female = rf"^(?:{FEMALE})(?!\p{{L}})"
    titled = keyed.select("row_key", F.explode(_all(F.col("text"), NAME)).alias("name"))
    words = titled.select("row_key", F.when(F.col("name").rlike(female), "f").otherwise("m").alias("title"),
                          _all(F.regexp_replace("name", r"^[\p{L}-]+\.?", ""), WORD).alias("words"))
    words = (words.select("row_key", "title", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
             .select("row_key", F.lower("word").alias("word"), F.when(F.col("at") + 1 < F.col("size"), F.col("title")).alias("gender")))
    words = stored(words.distinct(), "name-words")
    known = stored(words.filter("gender IS NOT NULL").groupBy("word")
                   .agg(F.min("gender").alias("low"), F.max("gender").alias("high"))
                   .filter("low = high").select("word", F.col("low").alias("known")), "first-names")
    identity = F.concat(F.coalesce("known", "gender", F.lit("n")), F.lit(" "), "word")
    return words.join(known, "word", "left").select("row_key", "word", identity.alias("identity"))


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with every word that ``names`` maps replaced, in capitals where it was."""
    def new(word: Column) -> Column:
        drawn = F.try_element_at(names, F.lower(word))
        return F.coalesce(F.when((word == F.upper(word)) & (F.length(word) > 1), F.upper(drawn)).otherwise(drawn), word)

    pieces = F.zip_with(F.split(text, WORD, -1), F.transform(_all(text, WORD), new),
                        lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    return F.when(names.isNull(), text).otherwise(F.array_join(pieces, ""))


def surrogate_table(values: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each distinct (kind, identity) in ``values``: kind, identity, drawn.

    Of the values that draw the same surrogate, one keeps it; the others draw again,
    and so does a value whose draw is itself a value of the texts.
    """
    todo = stored(values.select("kind", "identity").distinct(), "identities")
    real = todo.select("kind", F.when(F.col("kind") == "mail", F.regexp_replace("identity", r"\.\p{L}+$", ""))
                       .when(F.col("kind") == "name", F.initcap(F.substring("identity", 3, 1_000)))
                       .otherwise(F.col("identity")).alias("drawn")).distinct()
    done, turn = None, 0
    while not todo.isEmpty():
        drawn = todo.withColumn("drawn", _draw(F.col("kind"), F.col("identity"), secret, turn))
        free = drawn.join(real, ["kind", "drawn"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "drawn"), ["kind", "drawn"], "left_anti")
        won = stored(free.groupBy("kind", "drawn").agg(F.min("identity").alias("identity"))
                     .select("kind", "identity", "drawn"), "surrogates")
        done = won if done is None else done.unionAll(won)
        todo = stored(todo.join(won, ["kind", "identity"], "left_anti"), "clashing")
        turn += 1
    return done if done is not None else todo.withColumn("drawn", F.lit(""))


@any_columns
def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in text; all rows and columns stay.

    Texts without personal data, and null and empty ones, are unchanged; repeated rows
    are changed alike; an empty table stays empty.  ``n_chars`` is brought up to date
    if it was the length of the text.
    """
    keyed = with_row_key(docs)
    kind = F.col("kind")
    found = keyed.select("row_key", F.posexplode(_all(F.col("text"), ANY)).alias("at", "value"))
    found = stored(found.withColumn("kind", _kind(F.col("value"))).withColumn("identity", _identity(F.col("value"), kind)), "found")
    names = stored(name_words(keyed).withColumn("kind", F.lit("name")), "names")
    table = stored(surrogate_table(found.select("kind", "identity").unionAll(names.select("kind", "identity")), secret), "drawn")
    new = found.join(table, ["kind", "identity"]).select(
        "row_key", F.struct("at", _laid_out(F.col("value"), kind, F.col("drawn")).alias("new")).alias("value"))
    named = names.join(table, ["kind", "identity"]).groupBy("row_key", "word").agg(F.min("drawn").alias("drawn"))
    new = new.unionByName(named.select("row_key", F.struct("word", "drawn").alias("name")), allowMissingColumns=True)
    new = stored(new.groupBy("row_key").agg(F.array_sort(F.collect_list("value"))["new"].alias("new"),
                                            F.collect_list("name").alias("names")), "replacements")
    people = F.when(F.size("names") > 0, F.map_from_entries("names"))
    pieces = F.zip_with(F.split("text", ANY, -1), F.col("new"),
                        lambda gap, value: F.concat(_renamed(gap, people), F.coalesce(value, F.lit(""))))
    text = F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    out = keyed.join(new.hint("merge"), "row_key", "left").withColumn("_text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_chars") == F.length("text"), F.length("_text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.col("_text")).select(*docs.columns)


def session_secret(spark: SparkSession) -> str:
    """The secret in the setting ``spark.basketry.secret``; where it is not set, a new one that nobody keeps."""
    return spark.conf.get("spark.basketry.secret", None) or token_hex(32)


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, by the session's secret."""
    return replace_personal_data(read_table(spark, root, "documents"), session_secret(spark))
