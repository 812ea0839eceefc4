"""Personal data replaced by surrogates: keyed, of the same type and format, and distinct where the originals are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TITLES = {
    "m": "Mr Herr Señor Monsieur Signor господин".split(),
    "f": "Mrs Ms Miss Frau Señora Madame Signora госпожа".split(),
    "n": "Dr Prof".split(),
}
LETTER, NO_LETTER = r"[\p{L}\p{N}]", r"(?<![\p{L}\p{N}])"
# A capitalised name, without the 's of a possessive.
NAME = r"\p{Lu}(?:\p{L}|['\u2019-](?!s(?!\p{L}))\p{L})+"
# Dates and spans of years, which are grouped like phone numbers.
DATE = (
    r"(?:(?:19|20)[0-9]{2}[.-][01][0-9][.-][0-3][0-9]|[0-3][0-9][.-][01][0-9][.-](?:19|20)[0-9]{2}"
    r"|(?:1[89]|20)[0-9]{2}[ -](?:1[89]|20)[0-9]{2})(?![0-9])"
)
# Phone numbers. The first two forms have a fixed length, so a number after them stays apart.
PHONES = (
    r"(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    r"(?:\+33[ .-]?(?:\(0\))?|0)[1-9](?:[ .-][0-9]{2}){4}(?![0-9])",
    # With a country code: at least 6 digits more.
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?"
    rf"[0-9](?:[0-9]|[ .-](?!{DATE})[0-9](?=[0-9])){{5,13}}(?![0-9])",
    # With an area code in brackets: at least 6 digits more.
    rf"\([0-9]{{1,4}}\)[ .-]?[0-9](?:[0-9]|[ .-](?!{DATE})[0-9](?=[0-9])){{5,14}}(?![0-9])",
    # Otherwise 8 digits or more in groups of at least two, but no decimal fractions.
    r"(?<![0-9][.,])(?=[0-9]+(?:[ -]|\.[0-9]+[.-])[0-9]{2})"
    rf"(?!{DATE})[0-9](?:[0-9]|[ .-](?!{DATE})[0-9](?=[0-9])){{7,18}}(?![0-9a-fA-F])",
)
IP = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
# In order: what a card number and a phone number have in common is a card's.
NUMBERS = (
    IP,
    r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
    r"|(?:[0-9]{4}[ -]){3}[0-9]{1,4}(?:[ -][0-9]{3}(?![ -]?[0-9]))?)(?![0-9])",
    NO_LETTER + "(?:" + "|".join(PHONES) + ")",
    r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
)
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ipv6": r"(?=[0-9a-fA-F]{0,4}+:[0-9a-fA-F:])(?<![\p{L}\p{N}:])(?=[a-fA-F:]*[0-9])"
    r"(?=[0-9a-fA-F:]*::|(?:[0-9a-fA-F]{1,4}:){7})[0-9a-fA-F]{0,4}(?:::?[0-9a-fA-F]{1,4}){1,7}(?![\p{L}\p{N}:])",
    "number": "(?=[+(0-9])(?:" + "|".join(NUMBERS) + ")",
    "secret": NO_LETTER + r"(?=[a-fA-F]*[0-9])[0-9a-fA-F]{24,}(?![\p{L}\p{N}])",
    "person": NO_LETTER
    + "(?:"
    + "|".join(title for titles in TITLES.values() for title in titles)
    + rf")\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# Syllables that surrogate names are made of, by script.
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se".split(),
    "cyrillic": "ба бе би бо да де ди до фа фе ка ке ки ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се".split(),
}
# Last letters of names, by script, then given name or surname, then gender. No two share their last letter
# but the forms of one name, so names with different beginnings never coincide.
ENDINGS = {
    "latin given": {"m": "n", "f": "lia", "n": "s"},
    "latin surname": {"m": "rt", "f": "rt", "n": "rt"},
    "cyrillic given": {"m": "н", "f": "лия", "n": "с"},
    "cyrillic surname": {"m": "ров", "f": "рова", "n": "ров"},
}
ANY_ENDING = "(?:" + "|".join(sorted({e for forms in ENDINGS.values() for e in forms.values()}, key=len, reverse=True)) + ")$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def _surname(name: Column) -> Column:
    """One value for the forms that men and women of a family have of their name."""
    return F.regexp_replace(F.lower(name), "(ов|ев|ёв|ин|ын)а$", "$1")


def _gender(entity: Column) -> Column:
    title = F.regexp_replace(F.split(entity, " ")[0], r"\.", "")
    return F.when(title.isin(TITLES["f"]), "f").when(title.isin(TITLES["m"]), "m").otherwise("n")


def _parts(entity: Column) -> Column:
    """The replaceable parts of an entity: (kind, value), with one value for all spellings of a part.

    A person's names are parts of their own, so 'Ms Ada Byron' and a later
    'Mr Byron' keep the same surname.
    """
    part = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    names = F.split(entity, " ")
    last = lambda at: at == F.size(names) - 2
    named = F.transform(
        F.slice(names, 2, 2),
        lambda name, at: F.struct(
            F.concat(_script(name), F.when(last(at), " surname").otherwise(" given")).alias("kind"),
            F.when(last(at), _surname(name)).otherwise(F.lower(name)).alias("value"),
        ),
    )
    return (
        F.when(entity.contains("@"), F.array(part("email", F.lower(entity))))
        .when(entity.rlike(f"^(?:{IP})$"), F.array(part("ip", entity)))
        .when(entity.rlike("^[0-9a-fA-F:]*:[0-9a-fA-F:]*$"), F.array(part("ipv6", F.lower(entity))))
        .when(entity.rlike("^[0-9a-fA-F]{24,}$"), F.array(part("secret", F.lower(entity))))
        .when(entity.rlike(r"^\P{L}+$"), F.array(part("digits", _digits(entity))))
        .otherwise(named)
    )


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The replacement of a part, or the beginning of a name's, drawn from a keyed digest of kind, value and attempt.

    Each further attempt draws a name with one syllable more, and addresses leave the
    private network for the larger reserved one, so that there is room for all values.
    """
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 256)
    number = lambda at: F.conv(F.substring(digest, 6 * at + 1, F.lit(6)), 16, 10).cast("long")
    long_digest = F.substring(F.repeat(digest, 8), 1, 512)
    digits = F.translate(long_digest, "abcdef", "385274")
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    network = F.when(attempt == 0, "10").otherwise((240 + number(F.lit(3)) % 16).cast("string"))
    surrogate = (
        F.when(kind == "email", F.concat(F.substring(letters, 1, 10), F.lit("@"), F.substring(letters, 11, 5), F.lit(".example")))
        .when(kind == "ip", F.concat_ws(".", network, *((number(F.lit(i)) % 256).cast("string") for i in range(3))))
        .when(kind == "ipv6", F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(digest, 4 * i + 1, 4)) for i in range(6))))
        .when(kind == "secret", F.rpad(digest, F.length(value), digest))
        .when(kind == "digits", F.rpad(F.substring(digits, 1, 60), F.length(value), "7"))
    )
    for script, some in SYLLABLES.items():
        syllables = F.array(*map(F.lit, some))
        drawn = F.transform(
            F.sequence(F.lit(0), F.least(attempt + 2, F.lit(9))),
            lambda at: F.get(syllables, (number(at) % 32).cast("int")),
        )
        surrogate = surrogate.when(kind.startswith(script), F.array_join(drawn, ""))
    return surrogate


def surrogate_table(parts: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (``kind``, ``value``), no two alike and none equal to an original.

    Where two parts of a kind draw the same surrogate, or one draws a value
    that occurs in the data, the later draws again, until none is left.
    """
    table = parts.distinct().withColumn("attempt", F.lit(0))
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    while True:
        table = table.withColumn("surrogate", _surrogate(kind, value, attempt, key)).checkpoint()
        first = table.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value"))["value"].alias("holder"), F.count("*").alias("holders")
        )
        # A name must not become another's original in any of its forms.
        taken = table.select(
            F.explode(F.array("value", F.regexp_replace("value", ANY_ENDING, ""))).alias("surrogate"),
            F.lit(True).alias("original"),
        ).distinct()
        clashes = (
            first.join(taken, "surrogate", "left")
            .where("holders > 1 or original")
            .checkpoint()
        )
        if clashes.isEmpty():
            return table.select("kind", "value", "surrogate")
        moved = F.col("holder").isNotNull() & (F.col("original").isNotNull() | (F.col("holder") != value))
        table = table.join(clashes, ["kind", "surrogate"], "left").select(
            "kind", "value", (attempt + F.coalesce(moved, F.lit(False)).cast("int")).alias("attempt")
        )


def _name(kind: Column, beginning: Column, gender: Column) -> Column:
    """A surrogate name with the ending of its kind and gender."""
    forms = F.create_map(
        *(F.lit(x) for of, forms in ENDINGS.items() for form, end in forms.items() for x in (f"{of} {form}", end))
    )
    return F.initcap(F.concat(beginning, F.try_element_at(forms, F.concat_ws(" ", kind, gender))))


def _like(original: Column, new: Column) -> Column:
    """The new name in capitals if the original is."""
    return F.when(original == F.upper(original), F.upper(new)).otherwise(new)


def _mentions(plain: Column, surrogates: Column) -> Column:
    """Text between entities, with the names replaced that stand after a title elsewhere in the document."""

    def renamed(name: Column) -> Column:
        known = lambda place, value: F.try_element_at(surrogates, F.concat(_script(name), F.lit(f" {place} "), value))["name"]
        return F.coalesce(_like(name, F.coalesce(known("surname", _surname(name)), known("given", F.lower(name)))), name)

    pattern = NO_LETTER + NAME
    return F.array_join(
        F.zip_with(
            F.split(plain, pattern, -1),
            F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(0)), renamed),
            lambda text, name: F.concat(text, F.coalesce(name, F.lit(""))),
        ),
        "",
    )


def _rendered(entity: Column, surrogates: Column) -> Column:
    """The entity with its parts replaced, in its own format."""
    of = lambda part: F.element_at(surrogates, F.concat_ws(" ", part["kind"], part["value"]))["surrogate"]
    parts = _parts(entity)
    first = F.get(parts, 0)
    new = of(first)
    in_format = F.array_join(
        F.transform(
            F.split(entity, ""),
            lambda char, at: F.when(
                char.rlike("[0-9]"),
                F.substring(new, F.length(_digits(F.substring(entity, F.lit(1), at + 1))), F.lit(1)),
            ).otherwise(char),
        ),
        "",
    )
    upper = (entity == F.upper(entity)) & (entity != F.lower(entity))
    names = F.concat_ws(
        " ",
        F.split(entity, " ")[0],
        F.transform(
            parts,
            lambda part, at: _like(F.get(F.split(entity, " "), at + 1), _name(part["kind"], of(part), _gender(entity))),
        ),
    )
    return (
        F.when(first["kind"] == "digits", in_format)
        .when(first["kind"].isin("email", "secret"), F.when(upper, F.upper(new)).otherwise(new))
        .when(first["kind"].isin("ip", "ipv6"), new)
        .otherwise(names)
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text`` and add ``n_replaced``, the number of places changed.

    Finds mail and network addresses, phone and card numbers, long hexadecimal
    secrets, and names after a title; such a name is also replaced where the same document
    has it without one (``n_replaced`` leaves these out). One value has one surrogate in all
    documents, different values have different ones, and the same ``key``
    gives the same surrogates again, but for values that clashed with others.
    Numbers keep their length and grouping, names their gender and script; a family keeps one surname.
    Documents without such data, and null texts, pass unchanged.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    affected = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    parts = (
        docs.where(affected)
        .select("doc_id", F.explode(F.array_distinct(found)).alias("entity"))
        .select("doc_id", _gender(F.col("entity")).alias("gender"), F.inline(_parts(F.col("entity"))))
        .groupBy("doc_id", "kind", "value")
        .agg(F.min("gender").alias("gender"))
        .checkpoint()
    )
    surrogates = surrogate_table(parts.select("kind", "value"), key)
    name = _name(F.col("kind"), F.col("surrogate"), F.col("gender")).alias("name")
    entry = F.struct(F.concat_ws(" ", "kind", "value"), F.struct("surrogate", name))
    by_document = (
        parts.join(surrogates, ["kind", "value"])
        .groupBy(F.col("doc_id").alias("surrogates__of"))
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("surrogates__map"),
            F.max(F.col("kind").isin(*ENDINGS)).alias("surrogates__named"),
        )
    )
    known = F.col("surrogates__map")
    between = lambda plain: F.when(F.col("surrogates__named"), _mentions(plain, known)).otherwise(plain)
    replaced = F.array_join(
        F.zip_with(
            F.split("text", ANY, -1),
            F.transform("surrogates__found", lambda entity: _rendered(entity, known)),
            lambda plain, new: F.concat(between(plain), F.coalesce(new, F.lit(""))),
        ),
        "",
    )
    changed = (
        docs.where(affected)
        .withColumn("surrogates__found", found)
        .join(by_document, F.col("doc_id").eqNullSafe(F.col("surrogates__of")))
        .withColumns({"text": replaced, "n_replaced": F.size("surrogates__found")})
        .select(*docs.columns, "n_replaced")
    )
    return docs.where(~affected).withColumn("n_replaced", F.lit(0)).unionByName(changed)
