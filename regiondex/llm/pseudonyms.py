"""Personal data replaced by surrogates of the same kind and format.

Each distinct e-mail address, phone, card, bank account (IBAN) and social security
number, IP address and person's name gets one surrogate, derived from a secret
key: the same entity has the same surrogate in all texts, whatever its spelling, and
no two entities share one. A full name keeps the surrogate of its surname, so that
mentions by surname alone still refer to the same person.

A person is a name after a title, or after a common given name. Title or given name
decide the gender, the letters the script (Latin, Cyrillic or Greek). Other names
without a title stay, as no pattern tells them from ordinary words. Everything is a
Spark SQL expression.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.storage import cut, stored

#: Titles before a name, by the gender they tell; the last ones tell none.
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Господин", "Κύριος")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа", "Κυρία")
NEUTRAL = ("Dr", "Prof", "Professor", "Doctor", "Docteur", "Доктор")
#: Common given names that tell a person without a title, by gender.
MEN = ("James John Robert Michael William David Richard Thomas Charles Peter Hans Klaus Wolfgang Jürgen Stefan Jean Pierre Michel "
       "François Philippe José Juan Carlos Luis Miguel Javier Иван Сергей Алексей Дмитрий Γιώργος Νίκος").split()
WOMEN = ("Mary Patricia Jennifer Elizabeth Linda Susan Sarah Karen Anna Maria Ursula Monika Petra Sabine Marie Nathalie Isabelle "
         "Sophie Françoise Carmen Ana Isabel Lucía Ольга Елена Наталья Татьяна Ελένη Μαρία").split()
#: Given names of surrogates by gender and script, and syllables that make up surnames, one for each hex digit.
GIVEN = {("m", "latin"): "Adam Ben Carl Daniel Erik Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul",
         ("f", "latin"): "Anna Bella Clara Diana Emma Flora Greta Helena Ida Julia Klara Laura Maria Nora Olga Paula",
         ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Юрий",
         ("f", "cyrillic"): "Анна Белла Вера Галина Дарья Ева Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Юлия",
         ("m", "greek"): "Αντώνης Βασίλης Γιάννης Δημήτρης Ηλίας Θανάσης Κώστας Λευτέρης Μάριος Νίκος Ορέστης Παύλος Σπύρος Τάσος Φώτης Χρήστος",
         ("f", "greek"): "Αγγελική Βασιλική Γεωργία Δέσποινα Ειρήνη Ζωή Ηρώ Θάλεια Ιωάννα Κατερίνα Λυδία Μαρία Νίκη Ξένια Ρέα Σοφία"}
SYLLABLES = {"latin": "ba do fe gi ka lu me ni po ra se ti vo wa xe zu",
             "cyrillic": "ба до фе ги ка лу ме ни по ра се ти во ша хе зу",
             "greek": "βα δο φε γι κα λου με νι πο ρα σε τι βο θα ξε ζου"}
SCRIPTS = {"cyrillic": r"\p{IsCyrillic}", "greek": r"\p{IsGreek}", "latin": ""}

#: What may stand between two digits of an international phone number.
GAP = r"(?: ?[(/] ?|\) ?|[ .\x{A0}\x{202F}-])?"
#: + and the code of a country other than those of +1.
COUNTRY = r"\+(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
#: A part of a name, hyphens and apostrophes within it included, but no possessive ending.
NAME = r"\p{Lu}\p{L}*+(?:['\x{2019}-]\p{L}{2,}+)*+"
TITLE = rf"(?:(?:{'|'.join(MALE + FEMALE + NEUTRAL)})\.? )"
#: A whole entity of each kind; a text is searched for the first that fits at a place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])",
    "phone": rf"(?<![\w+])\+(?:1(?:{GAP}[0-9]){{10}}|[2-9](?:{GAP}[0-9]){{7,14}})(?!\w)|"
             r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
    "card": r"(?<![\w.+-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "ip6": r"(?<![\w:])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|"
           r"(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "person": rf"(?<!\w)(?:{TITLE}{{1,2}}(?:(?:\p{{Lu}}\.|{NAME}) ){{0,2}}|(?:{'|'.join(MEN + WOMEN)}) (?:(?:\p{{Lu}}\.|{NAME}) )?){NAME}",
}
ANY = "(?U)" + "|".join(PATTERNS.values())
#: What tells a person, and the letters it starts with, which rule out most places at once.
CUES = (*MALE, *FEMALE, *NEUTRAL, *MEN, *WOMEN)
#: Any text with an entity matches this cheaper pattern.
HINT = (r"@|\+[0-9]|[0-9][0-9 .()-]{5}|[A-Z][0-9]{2}|:[0-9A-Fa-f]{0,4}:|"
        rf"(?=[{''.join(sorted({cue[0] for cue in CUES}))}])(?:{'|'.join(CUES)})\.? ")


def _names(found: Column) -> Column:
    """The parts of a person's name, without titles."""
    return F.split(F.regexp_replace(found, f"^{TITLE}+", ""), " ")


def _kind(found: Column) -> Column:
    told = found.rlike(rf"^{TITLE}?(?:{'|'.join(FEMALE)})\b") | (
        ~found.rlike(rf"^{TITLE}?(?:{'|'.join(MALE)})\b") & _names(found)[0].isin(WOMEN))
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    return (F.when(found.contains("@"), F.lit("email")).when(found.contains(":"), F.lit("ip6"))
            .when(found.rlike("^[A-Z]{2}[0-9]"), F.lit("iban"))
            .when(found.rlike(r"^\p{L}"), F.when(told, F.lit("f")).otherwise(F.lit("m")))
            .when(found.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), F.lit("ip"))
            .when(found.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), F.lit("ssn"))
            .when(found.startswith("+") | (digits < 13), F.lit("phone")).otherwise(F.lit("card")))


def _core(kind: Column, found: Column) -> Column:
    """What is the same in all spellings of an entity: a surname, the digits, lower case.

    Phone numbers of +1 have ten digits, with or without it; others have their
    country's code before them, and no 0 in brackets.
    """
    digits = F.regexp_replace(found, "[^0-9]", "")
    abroad = F.regexp_replace(F.regexp_replace(found, r"\(0\)", ""), "[^0-9+]", "")
    phone = F.when(abroad.rlike("^" + COUNTRY), F.regexp_replace(abroad, f"^({COUNTRY})", "$1 ")).otherwise(F.right(digits, F.lit(10)))
    return (F.when(kind.isin("m", "f"), F.lower(F.regexp_extract(found, r"([^ ]+)$", 1)))
            .when(kind == "phone", phone).when(kind.isin("card", "ssn"), digits)
            .when(kind == "iban", F.replace(found, F.lit(" "), F.lit(""))).otherwise(F.lower(found)))


def _full_name(kind: Column, found: Column) -> Column:
    """First given name and surname in lower case; null for other entities and for surnames alone."""
    names = _names(found)
    return F.when(kind.isin("m", "f") & (F.size(names) > 1), F.lower(F.concat_ws(" ", names[0], F.element_at(names, -1))))


def _by_script(core: Column, choices: dict[str, Column]) -> Column:
    """The choice for the script of a name."""
    return F.coalesce(*[F.when(core.rlike(SCRIPTS[script]) if SCRIPTS[script] else F.lit(True), choices[script]) for script in SCRIPTS])


def _given(gender: Column, core: Column) -> Column:
    """The given names, in lower case, that fit a gender and a name's script."""
    tables = {key: F.array(*map(F.lit, names.lower().split())) for key, names in GIVEN.items()}
    return F.when(gender == "f", _by_script(core, {x: tables["f", x] for x in SCRIPTS})).otherwise(
        _by_script(core, {x: tables["m", x] for x in SCRIPTS}))


def _letters(code: Column, parts: str | Column) -> Column:
    """A part for each hex digit of ``code``, joined."""
    table = F.array(*map(F.lit, parts.split())) if isinstance(parts, str) else parts
    return F.array_join(F.transform(F.split(code, ""), lambda c: F.get(table, F.conv(c, 16, 10).cast("int"))), "")


def _luhn(digits: Column) -> Column:
    """The checksum of a card number, modulo 10."""
    def value(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (i % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda s, x: s + x) % 10


def _iban(core: Column, code: Column) -> Column:
    """An account of the same country and form, with the right check digits."""
    def changed(c: Column, i: Column) -> Column:
        digit = F.conv(F.substring(code, i + 1, F.lit(1)), 16, 10).cast("int")
        return F.when(c.rlike("[0-9]"), (digit % 10).cast("string")).otherwise(F.char(digit + 65))

    def remainder(total: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97

    country, body = F.substring(core, 1, 2), F.array_join(F.transform(F.split(F.substring(core, 5, 40), ""), changed), "")
    rest = F.aggregate(F.split(F.concat(body, country, F.lit("00")), ""), F.lit(0), remainder)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), body)


def _surrogate(key: str, kind: Column, core: Column, attempt: Column) -> Column:
    """A core of the same kind; another for each attempt."""
    code = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, core, attempt.cast("string")), 256)
    digits = F.translate(code, "abcdef", "012345")
    octets = [(F.conv(F.substring(code, at, 2), 16, 10).cast("int") % 223 + 1).cast("string") for at in (1, 3, 5, 7)]
    # More attempts make longer names, so there are always enough.
    syllables = F.substring(code, F.lit(1), (F.lit(4) + attempt).cast("int"))
    surname = _by_script(core, {script: _letters(syllables, SYLLABLES[script]) for script in SCRIPTS})
    local = _letters(F.substring(code, F.lit(9), (F.lit(5) + attempt).cast("int")), SYLLABLES["latin"])
    number = F.regexp_extract(core, r"([0-9]*)@", 1)
    ending = F.when(core.rlike(r"\.(com|org|net)$"), F.regexp_extract(core, r"([a-z]+)$", 1)).otherwise(F.lit("com"))
    last = F.when(number == "", _letters(F.substring(code, 40, 2), SYLLABLES["latin"])).otherwise(
        F.substring(digits, F.lit(1), F.length(number)))
    email = F.concat(local, F.when(core.rlike(r"\.[^@]*@"), F.lit(".")).otherwise(F.lit("")), last,
                     F.lit("@example."), ending)
    country = F.regexp_extract(core, r"^(\+[0-9]+ )", 1)
    phone = F.concat(country, F.translate(F.substring(digits, 1, 1), "01", "89"),
                     F.substring(digits, F.lit(2), F.length(core) - F.length(country) - 1))
    # The first digit tells the card's network; the last keeps the checksum right or wrong as it was.
    start = F.concat(F.substring(core, 1, 1), F.substring(digits, F.lit(2), F.length(core) - 2))
    card = F.concat(start, ((_luhn(core) - _luhn(F.concat(start, F.lit("0"))) + 10) % 10).cast("string"))
    # A full name has its surname beside the new given name, which so differs among people of one surname.
    given = _letters(F.substring(code, F.lit(1), attempt + 1), _given(F.left(kind, F.lit(1)), core))
    full = F.concat_ws(" ", given, F.regexp_extract(core, r"([^ ]+)$", 1))
    # Addresses of a network kept for examples, and numbers that are never given to anyone.
    groups = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(code, at, 4) for at in (1, 5, 9, 13, 17, 21)])
    unused = F.concat(F.lit("9"), F.substring(digits, 2, 8))
    return (F.when(kind == "email", email).when(kind.endswith(" full"), full).when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "phone", phone).when(kind == "card", card).when(kind == "iban", _iban(core, code))
            .when(kind == "ip6", groups).when(kind == "ssn", unused).otherwise(surname))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, core, surrogate) of the distinct entities (kind, core); no surrogate is used twice or is an entity.

    Where two entities meet in one surrogate, the first keeps it and the others
    try again, until none meet. Only those that try again take part in a round.
    """
    taken = entities.select("kind", F.col("core").alias("surrogate"))
    done, rest, attempt = [], entities, 0
    while True:
        tried = rest.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("core"), F.lit(attempt)))
        first = tried.groupBy("kind", "surrogate").agg(F.min("core").alias("core")).join(
            taken, ["kind", "surrogate"], "left_anti")
        for earlier in done:
            first = first.join(earlier.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        done.append(cut(first.select("kind", "core", "surrogate")))
        rest = cut(rest.join(done[-1], ["kind", "core"], "left_anti"))
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        attempt += 1


def _written(key: str, found: Column, kind: Column, surrogate: Column, full: Column) -> Column:
    """The surrogate in the format of one spelling; ``full`` is that of a full name."""
    def in_place(state: Column, c: Column) -> Column:
        # Digits are replaced from the right, so that a country code stays.
        digit = c.rlike("[0-9]") & (state["n"] > 0)
        return F.struct(F.concat(F.when(digit, F.substring(new_digits, state["n"], F.lit(1))).otherwise(c),
                                 state["text"]).alias("text"),
                        (state["n"] - digit.cast("int")).alias("n"))
    new_digits = F.regexp_replace(surrogate, r"^\+[0-9]+ ", "")
    start = F.struct(F.lit("").alias("text"), F.length(new_digits).alias("n"))
    numbers = F.aggregate(F.split(F.reverse(found), ""), start, in_place, lambda s: s["text"])
    names = _names(found)

    def other_name(name: Column, i: Column) -> Column:
        picked = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lower(name)), 256)
        new = F.when(i == 0, F.split(full, " ")[0]).otherwise(_letters(F.left(picked, F.lit(1)), _given(kind, name)))
        return F.initcap(F.when(name.endswith("."), F.concat(F.left(new, F.lit(1)), F.lit("."))).otherwise(new))

    given = F.transform(F.slice(names, F.lit(1), F.size(names) - 1), other_name)
    person = F.concat(F.regexp_extract(found, f"^({TITLE}*)", 1), F.array_join(F.concat(given, F.array(F.initcap(surrogate))), " "))
    spaced = F.when(found.contains(" "), F.regexp_replace(surrogate, "(.{4})(?=.)", "$1 ")).otherwise(surrogate)
    return (F.when(kind.isin("phone", "card", "ssn"), numbers).when(kind.isin("m", "f"), person)
            .when(kind == "iban", spaced).otherwise(surrogate))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and their number as n_replaced.

    All other columns and rows stay as they are, repeated rows too; an earlier
    n_replaced is replaced. Texts
    without entities, null and empty ones are unchanged. Text between entities
    is kept to the character.
    """
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    plain = docs.where(~hinted).withColumn("n_replaced", F.lit(0).cast("long"))
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    rows = docs.where(hinted).select("text").where(F.col("text").rlike(ANY))
    mentions = stored(rows.select(F.sha2("text", 256).alias("digest"), F.explode(found).alias("found"))
                      .withColumn("kind", _kind(F.col("found")))
                      .withColumn("core", _core(F.col("kind"), F.col("found")))
                      .withColumn("full", _full_name(F.col("kind"), F.col("found"))), "mentions")
    people = mentions.where("full is not null").select(F.concat("kind", F.lit(" full")).alias("kind"), F.col("full").alias("core"))
    chosen = surrogates(stored(mentions.select("kind", "core").unionByName(people).distinct(), "entities"), key)
    pairs = mentions.distinct().join(chosen, ["kind", "core"]).select("digest", "found", "kind", "full", "surrogate")
    names = chosen.where(F.col("kind").endswith(" full")).select(
        F.substring("kind", 1, 1).alias("kind"), F.col("core").alias("full"), F.col("surrogate").alias("new_full"))
    # Only full names are joined again; the many rows without one would all meet in one task.
    pairs = pairs.where("full is not null").join(names, ["kind", "full"]).unionByName(
        pairs.where("full is null").withColumn("new_full", F.lit(None).cast("string")))
    pairs = pairs.select("digest", "found", _written(key, *map(F.col, ("found", "kind", "surrogate", "new_full"))).alias("new"))
    changes = pairs.groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("changes"))

    # The columns of docs are kept in one, so that none of their names matters here.
    columns = [c for c in docs.columns if c != "n_replaced"]
    touched = docs.where(hinted).select(F.struct(*columns).alias("row"), F.sha2("text", 256).alias("digest"))
    touched = touched.join(changes, "digest", "left")
    old = F.col("row.text")
    between, places = F.split(old, ANY, -1), F.regexp_extract_all(old, F.lit(ANY), F.lit(0))
    replaced = F.concat(F.transform(places, lambda x: F.element_at("changes", x)), F.array(F.lit("")))
    text = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, b)), "")
    known = F.col("changes").isNotNull()
    return touched.select(
        *(F.when(known, text).otherwise(old).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns),
        F.when(known, F.size(places)).otherwise(0).cast("long").alias("n_replaced")).unionByName(
            plain.select(*columns, "n_replaced"))


#: Session setting with the secret key that surrogates are derived from.
KEY_SETTING = "spark.regiondex.pseudonym.key"


def secret_key(spark: SparkSession) -> str:
    """The key that the session names; without one, a new random key, so that surrogates differ from run to run."""
    return spark.conf.get(KEY_SETTING, None) or token_hex(32)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, secret_key(spark))
