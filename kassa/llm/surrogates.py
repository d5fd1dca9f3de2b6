"""Private data replaced by surrogates of the same kind.

E-mail addresses, phone and card numbers, national ids, IP addresses, access
keys, passwords and titled names are found by pattern, and the words of a titled name
wherever else the same text has them with a capital.  Every distinct value gets
one surrogate for the whole corpus, derived from it with a secret key: letters
become letters, digits digits, punctuation and case stay, names keep gender and
script.  The surrogates are then checked against each other and against all real
values; one that is taken is derived anew, so different people stay different and
mentions of one person stay the same.

Defined results: null texts stay null, texts without private data are returned
unchanged, numbers without a card's valid check digit are no cards, repeated rows are each treated, and a value written in two formats keeps each format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import stored

# Titles that tell the gender of the name after them.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
}
# Given names by script and gender, and the parts surnames are made of.
GIVEN = {
    "latin f": ["Alma", "Bianca", "Carla", "Dora", "Elena", "Flora", "Greta", "Helena", "Irma", "Julia", "Laura", "Nina"],
    "latin m": ["Adrian", "Bruno", "Conrad", "David", "Emil", "Felix", "Gustav", "Hugo", "Ivo", "Julian", "Leon", "Oscar"],
    "cyrillic f": ["Алина", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Нина", "Ольга"],
    "cyrillic m": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Юрий"],
}
SURNAMES = {
    "latin": (["Bar", "Cor", "Dal", "Fen", "Gar", "Hol", "Lin", "Mar", "Nor", "Pel", "Ros", "Tal", "Ver", "Win"],
              ["bach", "den", "ford", "gren", "land", "mont", "ner", "ris", "sen", "ton", "vale", "well"]),
    "cyrillic": (["Бел", "Вол", "Гор", "Дым", "Зим", "Кал", "Лес", "Мор", "Пол", "Сав"],
                 ["енко", "ук", "ских", "ман", "ян", "ович", "аш", "ель"]),
}

_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_NAME = r"\p{Lu}(?:\p{L}|['’-](?![sS](?!\p{L}))(?=\p{L}))+"  # without a possessive 's
# National numbers: in groups of 3, 3 and 4, or nine digits and more from a trunk 0 on, no date and not 13 in a row.
_NATIONAL = (r"(?:1[ .-])?[2-9]\d{2}(?<dash>[ .-])\d{3}\k<dash>\d{4}(?!\d)|"
             r"(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))(?=(?:[ /.-]?\d){9})(?!\d{13})0[1-9]\d{0,3}(?:[ /.-]?\d{2,8}){1,5}(?!\d)")
# Kinds with the pattern of a whole mention and that of the part that stays as it is.
KINDS = {
    "email": (r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", "^"),
    "ip": (r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)", "^"),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|" + _NATIONAL,
              r"^\+\d{1,3}(?=[ .-]|\()|^0|^1(?=[ .-])"),
    "card": (r"[3-6]\d{3}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{1,7}(?!\d)", "^$"),
    "national_id": (r"\d{3}-\d{2}-\d{4}(?![\d-])", "^"),
    "access_key": (r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])", "^A[KS]IA"),
    "secret": (r"(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_/+.-]{8,}",
               r"^\w+(?:-\w+)?\s*[=:]\s*[\"']?"),
    "name": (rf"(?:{_TITLE})\.? {_NAME}(?: {_NAME}){{0,2}}", rf"^(?:{_TITLE})\.? "),
}


PATTERN = r"(?<![\p{L}\d@+])(?:" + "|".join(mention for mention, _ in KINDS.values()) + ")"


def _by_kind(kind: Column, values: dict[str, Column], other: Column) -> Column:
    for name, value in values.items():
        other = F.when(kind == name, value).otherwise(other)
    return other


def _kind(mention: Column) -> Column:
    """The first kind whose pattern the whole mention fits; "number" is a card's without its check digit."""
    out = F.lit(None).cast("string")
    for name, (pattern, _) in reversed(KINDS.items()):
        valid = F.when(F.call_function("luhn_check", _canonical(mention)), name).otherwise("number") if name == "card" else F.lit(name)
        out = F.when(mention.rlike(f"^(?:{pattern})$"), valid).otherwise(out)
    return out


def _parts(mention: Column, kind: Column) -> Column:
    """What a mention keeps, and its values to replace: (label, [(kind, value)])."""
    label = _by_kind(kind, {k: F.regexp_extract(mention, keep, 0) for k, (_, keep) in KINDS.items()}, F.lit(""))
    value = F.substring(mention, F.length(label) + 1, F.length(mention))
    gender = F.when(label.rlike("^(?:" + "|".join(TITLES["f"]) + r")\.? "), " f").otherwise(" m")
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    words = F.split(value, " ")
    named = F.transform(words, lambda word, i: F.struct(
        F.when(i == F.size(words) - 1, F.concat(F.lit("surname "), script)).otherwise(
            F.concat(F.lit("given "), script, gender)).alias("kind"), word.alias("value")))
    plain = F.array(F.struct(kind.alias("kind"), value.alias("value")))
    return F.struct(label.alias("label"), F.when(kind == "name", named).otherwise(plain).alias("values"))


def _names(mentions: Column) -> Column:
    """The words of all titled names among the mentions: [(kind, value)]."""
    titled = F.filter(mentions, lambda mention: mention.rlike(f"^(?:{KINDS['name'][0]})$"))
    return F.array_distinct(F.flatten(F.transform(titled, lambda mention: _parts(mention, F.lit("name"))["values"])))


def _pattern_with(names: Column) -> Column:
    """PATTERN, or one of the names on its own with a capital; longer names come before their beginnings."""
    words = F.reverse(F.array_sort(F.array_distinct(F.transform(names, lambda name: F.lower(name["value"])))))
    return F.concat(F.lit(PATTERN + r"|(?<![\p{L}\d])(?=\p{Lu})(?iu:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))


def _canonical(value: Column) -> Column:
    """What two mentions of the same value share: letters and digits in lower case."""
    return F.lower(F.regexp_replace(value, r"[^\p{L}\p{Nd}]", ""))


def _identity(kind: Column, value: Column) -> Column:
    """What mentions of one value share: addresses count with their punctuation, all else without."""
    return F.when(kind.isin("email", "ip"), F.lower(value)).otherwise(_canonical(value))


def _surrogate(kind: Column, value: Column, attempt: int, key: str) -> Column:
    """A keyed replacement for a value's identity; another one for each attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 512)

    def number(i: Column | int, modulus: int) -> Column:
        place = F.pmod(F.lit(i) * 4, F.lit(124)).cast("int") + 1
        return F.conv(F.substring(digest, place, F.lit(4)), 16, 10).cast("int") % modulus

    def pick(i: int, choices: list[str]) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), number(i, len(choices)) + 1)

    letters = F.when(value.rlike("^[0-9a-f]+$"), 6).otherwise(26)
    places = F.sequence(F.lit(0), F.length(value) - 1)

    def swap(i: Column) -> Column:
        old = F.substring(value, i + 1, F.lit(1))
        return F.when(old.rlike("[0-9]"), number(i, 10).cast("string")).when(
            (kind == "email") & ~old.rlike("[a-z]"), old).otherwise(F.char(97 + number(i, 1 << 16) % letters))

    swapped = F.array_join(F.transform(places, swap), "")
    # An e-mail address keeps its punctuation and ending; from the fourth attempt on it grows, so short ones never run out.
    ending = F.regexp_extract(value, r"\.[a-z]+$", 0)
    longer = [F.char(97 + number(7 * i + 3, 26)) for i in range(attempt - 2)]
    email = F.concat(*longer, F.substring(swapped, F.lit(1), F.length(value) - F.length(ending)), ending)
    address = F.concat_ws(".", *[(number(i, 254) + 1).cast("string") for i in range(4)])
    # Each attempt adds a hyphenated part, so names never run out.
    parts = range(attempt + 1)
    names = {f"given {k}": F.concat_ws("-", *[pick(i, n) for i in parts]) for k, n in GIVEN.items()}
    for script, (heads, tails) in SURNAMES.items():
        names[f"surname {script}"] = F.concat_ws("-", *[F.concat(pick(2 * i, heads), pick(2 * i + 1, tails)) for i in parts])
    # A card keeps its first digit and ends with the check digit that makes it valid.
    body = F.concat(F.substring(value, 1, 1), F.substring(swapped, F.lit(2), F.length(value) - 2))
    card = F.concat(body, F.array_join(F.filter(
        F.array(*[F.lit(str(digit)) for digit in range(10)]), lambda digit: F.call_function("luhn_check", F.concat(body, digit))), ""))
    return _by_kind(kind, names | {"email": email, "ip": address, "card": card}, swapped)


def _written(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention: its punctuation and case."""
    longer = F.when(kind == "email", F.length(surrogate) - F.length(value)).otherwise(0)

    def char(i: Column) -> Column:
        old = F.substring(value, i + 1, F.lit(1))
        place = F.when(kind == "email", longer + i + 1).otherwise(
            F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"[^\p{L}\p{Nd}]", "")))
        new = F.substring(surrogate, place, F.lit(1))
        return F.when(~old.rlike(r"[\p{L}\p{Nd}]"), old).when(old != F.lower(old), F.upper(new)).otherwise(new)

    formatted = F.concat(F.substring(surrogate, F.lit(1), longer),
                         F.array_join(F.transform(F.sequence(F.lit(0), F.length(value) - 1), char), ""))
    name = F.when((F.length(value) > 1) & (value == F.upper(value)), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind == "ip", surrogate).when(kind.rlike("^(given|surname) "), name).otherwise(formatted)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each distinct (kind, value); none equals a real value of its kind."""
    values = stored(values.distinct(), "private_values")
    real = values.select("kind", F.col("value").alias("taken"))
    settled, pending, attempt = None, values, 0
    while pending.limit(1).count():
        surrogate = _surrogate(F.col("kind"), F.col("value"), attempt, key)
        offered = stored(pending.select("kind", "value", surrogate.alias("surrogate"),
                                        _identity(F.col("kind"), surrogate).alias("taken")), f"offered_{attempt}")
        blocked = real if settled is None else real.unionByName(
            settled.select("kind", _identity(F.col("kind"), F.col("surrogate")).alias("taken")))
        first = offered.groupBy("kind", "taken").agg(F.min(F.struct("value", "surrogate")).alias("first"))
        won = stored(first.join(blocked, ["kind", "taken"], "left_anti").select("kind", "first.*"), f"won_{attempt}")
        settled = won if settled is None else settled.unionByName(won)
        pending = offered.join(won, ["kind", "value"], "left_anti").select("kind", "value")
        attempt += 1
    return values.withColumn("surrogate", F.lit("")).limit(0) if settled is None else settled


def replace_private(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``text`` with surrogates, ``n_mentions`` and ``kinds``, the kinds found, sorted."""
    text = F.col(text_column)
    found = docs.filter(text.rlike(PATTERN)).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("mentions")).withColumn("names", _names(F.col("mentions")))
    named, pattern = F.size("names") > 0, _pattern_with(F.col("names"))
    found = stored(found.select(
        "row", "id", "text", "names",
        F.when(named, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(F.col("mentions")).alias("mentions"),
        F.when(named, F.split("text", pattern, -1)).otherwise(F.split("text", PATTERN, -1)).alias("gaps")).drop("text"),
        "texts_with_private_data")
    mentions = found.select("row", "names", F.explode(F.array_distinct("mentions")).alias("mention")).withColumn(
        "kind", _kind(F.col("mention"))).filter("kind is null or kind <> 'number'")
    # A name on its own has the kind of the same word after a title.
    same = F.filter("names", lambda name: _canonical(name["value"]) == _canonical(F.col("mention")))
    alone = F.struct(F.lit("").alias("label"), F.array(F.struct(
        F.array_min(F.transform(same, lambda name: name["kind"])).alias("kind"), F.col("mention").alias("value"))).alias("values"))
    mentions = mentions.withColumn("parts", F.when(F.col("kind").isNull(), alone).otherwise(
        _parts(F.col("mention"), F.col("kind")))).withColumn("kind", F.coalesce("kind", F.lit("name")))
    values = mentions.select("row", "mention", F.col("kind").alias("found"), "parts.label",
                             F.posexplode("parts.values")).select(
        "row", "mention", "found", "label", "pos", "col.*").withColumn("canonical", _identity(F.col("kind"), F.col("value")))
    values = stored(values, "private_mentions")
    surrogates = assign_surrogates(values.select("kind", F.col("canonical").alias("value")), key)
    written = values.join(surrogates.withColumnRenamed("value", "canonical"), ["kind", "canonical"]).withColumn(
        "new", _written(F.col("kind"), F.col("value"), F.col("surrogate")))
    words = F.transform(F.array_sort(F.collect_list(F.struct("pos", "new"))), lambda part: part["new"])
    per_mention = written.groupBy("row", "mention", "found", "label").agg(F.array_join(words, " ").alias("new"))
    swaps = per_mention.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", F.concat("label", "new")))).alias("swaps"),
        F.array_join(F.array_sort(F.collect_set("found")), ",").alias("kinds"))
    swap = lambda mention: F.element_at("swaps", mention)
    new = F.concat(F.transform("mentions", lambda mention: F.coalesce(swap(mention), mention)), F.array(F.lit("")))
    replaced = F.coalesce(F.size(F.filter("mentions", lambda mention: swap(mention).isNotNull())), F.lit(0))
    treated = found.join(swaps, "row", "left").select(
        F.col("id").alias(id_column), F.array_join(F.zip_with("gaps", new, lambda gap, word: F.concat(gap, word)), "").alias("text"),
        replaced.alias("n_mentions"), F.coalesce("kinds", F.lit("")).alias("kinds"))
    clean = docs.filter(~F.coalesce(text.rlike(PATTERN), F.lit(False))).select(
        F.col(id_column), text.alias("text"), F.lit(0).alias("n_mentions"), F.lit("").alias("kinds"))
    return treated.unionByName(clean)
