"""Personal data replaced by keyed surrogates of the same kind and form.

Emails, phone numbers, payment cards, bank accounts, IP addresses, access tokens and full names
are found by pattern; names by common given names, or by a title or phrase before them. Each distinct one gets one surrogate in the whole corpus, so mentions of the same
person or number still agree; different ones never share a surrogate, and no surrogate is
something that the corpus really contains. Only DataFrame expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.graph import saved

#: Given names by gender and script; a name is replaced by another of its own list.
GIVEN_NAMES = {
    "female_latin": ["Alice", "Anna", "Camille", "Carmen", "Claire", "Elena", "Emma", "Greta", "Hannah", "Julia", "Laura", "Lucia", "Maria", "Marie", "Nina", "Olivia", "Paula", "Rosa", "Sophie", "Teresa"],
    "male_latin": ["Antonio", "Bernard", "Carlos", "Daniel", "David", "Felix", "Hans", "Hugo", "Jacques", "James", "Javier", "John", "Lukas", "Michael", "Oliver", "Pablo", "Peter", "Pierre", "Robert", "Thomas"],
    "female_cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Юлия"],
    "male_cyrillic": ["Алексей", "Андрей", "Борис", "Виктор", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей"],
}

#: Words that a name of any kind follows.
TITLES = ["Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "my name is", "My name is", "contact", "Contact", "Dear", "Sincerely"]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)

#: What is found, by kind. No pattern can match again inside a match, nor scan a long run of
#: letters from each of its characters.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "token": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|AKIA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36})(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    # +49 30 1234567, +33 6 12 34 56 78; (555) 123-4567; 555-123-4567; 030 1234567
    "phone": r"(?<![\d+])\+\d(?:[ ./-]?(?:\(\d{1,4}\)|\d)){6,14}(?!\d)"
    r"|(?<![\d(])\(\d{2,5}\) ?\d{3,4}[ -]?\d{3,5}(?!\d)"
    r"|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
    r"|(?<![\d.,])0\d{1,4}[ /-]\d{6,8}(?![.,]?\d)",
    "card": r"(?<!\d)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "address6": r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])",
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_GIVEN}) \p{{Lu}}\p{{Ll}}++|(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})[.,]? )\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++)(?!\p{{L}})",
}
ANY_PATTERN = "|".join(PATTERNS.values())

#: Letters and digits are replaced within their own list; all other characters stay.
ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåæèéêëìíîïòóôõöøùúûüýœ",
    "çðñßþčďłńřśšťžž",
    "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜÝŒ",
    "ÇÐÑÞČĎŁŃŘŚŠŤŽ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "АЕИОУЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "ΑΕΗΙΟΥΩ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
#: A letter of any other script becomes one of these.
OTHER_LETTERS = ALPHABETS[2]


def has_personal_data(text: Column) -> Column:
    """Whether a pattern matches. Texts without digits and @ need a search for names only."""
    return (text.rlike("[0-9@]") & text.rlike(ANY_PATTERN)) | text.rlike(PATTERNS["name"])


def kind_of(entity: Column) -> Column:
    chosen = F.lit("name")
    for kind in reversed([k for k in PATTERNS if k != "name"]):
        chosen = F.when(entity.rlike(rf"\A(?:{PATTERNS[kind]})\z"), kind).otherwise(chosen)
    return chosen


def redrawn(text: Column, seed: Column, alphabets: list[str] = ALPHABETS) -> Column:
    """Each character of ``text`` exchanged for a keyed one of the same alphabet."""

    def pick(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), (F.pmod(F.xxhash64(seed, i), F.lit(len(letters))) + 1).cast("int"), F.lit(1))

    def draw(c: Column, i: Column) -> Column:
        out = F.when(c.rlike(r"\p{L}"), pick(OTHER_LETTERS, i)).otherwise(c) if alphabets is ALPHABETS else c
        for letters in alphabets:
            out = F.when(F.lit(letters).contains(c), pick(letters, i)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c == "", c).otherwise(draw(c, i))), "")


def luhn_sum(number: Column) -> Column:
    """The check sum of a card number, a multiple of ten if it is valid."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    values = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v % 10 + F.floor(v / 10).cast("int"))


def as_valid(number: Column, entity: Column) -> Column:
    """``number`` with a last digit that makes it valid, if ``entity`` is valid too."""
    open_ = F.concat(F.substring(number, F.lit(1), F.length(number) - 1), F.lit("0"))
    digit = F.pmod(-luhn_sum(open_), F.lit(10)).cast("string")
    return F.when(luhn_sum(entity) % 10 == 0, F.concat(F.substring(open_, F.lit(1), F.length(open_) - 1), digit)).otherwise(number)


def surrogate(entity: Column, kind: Column, key: str, attempt: int) -> Column:
    """The surrogate that ``key`` gives an entity at the given attempt.

    Parts are drawn apart from each other. Later attempts add characters, so that short entities
    don't run out of surrogates of their form.
    """
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), kind, entity), 256)
    part = lambda name: F.xxhash64(seed, F.lit(name))
    longer, digits = redrawn(F.lit("na" * (attempt // 3)), part("more")), redrawn(F.lit("1" * (attempt // 3)), part("more"))
    address = F.array_join(
        F.transform(F.split(entity, r"\."), lambda o, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")), "."
    )
    local, domain = F.substring_index(entity, "@", 1), F.substring_index(F.substring_index(entity, "@", -1), ".", 1)
    email = F.concat(redrawn(local, part("local")), longer, F.lit("@"), redrawn(domain, part("domain")), F.lit(".example.org"))
    given, family = F.substring_index(entity, " ", 1), F.substring_index(entity, " ", -1)
    name = redrawn(given, part("given"))
    for names in GIVEN_NAMES.values():
        at = (F.pmod(part("given"), F.lit(len(names))) + 1).cast("int")
        name = F.when(given.isin(names), F.element_at(F.array(*map(F.lit, names)), at)).otherwise(name)
    # Endings that tell the bearer's gender stay.
    ending = F.regexp_extract(family, r"(ова|ева|ина|ская|ов|ев|ин|ский|ová)$", 1)
    stem = F.substring(family, F.lit(1), F.length(family) - F.length(ending))
    hexadecimal = F.when(entity == F.lower(entity), F.substring(seed, F.lit(1), F.length(entity))).otherwise(F.upper(F.substring(seed, F.lit(1), F.length(entity))))
    token = F.when(F.lower(entity).rlike(r"\A[0-9a-f]+\z"), hexadecimal).otherwise(
        F.concat(F.substring(entity, 1, 4), redrawn(F.substring(entity, F.lit(5), F.length(entity)), seed))
    )
    return (
        F.when(kind == "address", address)
        .when(kind == "address6", redrawn(entity, seed, ["0123456789abcdef", "ABCDEF"]))
        .when(kind == "email", email)
        .when(kind == "token", token)
        .when(kind == "iban", F.concat(F.substring(entity, 1, 2), redrawn(F.substring(entity, F.lit(3), F.length(entity)), seed)))
        .when(kind == "name", F.concat(name, F.lit(" "), redrawn(stem, part("family")), longer, ending))
        .when(kind == "card", as_valid(redrawn(entity, seed, ALPHABETS[:1]), entity))
        .otherwise(F.concat(redrawn(entity, seed, ALPHABETS[:1]), digits))
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` of all distinct entities, without collisions.

    Entities whose surrogate is taken, or occurs in the corpus itself, draw again; each turn
    works on those alone.
    """
    real = saved(entities.select("entity").distinct().withColumn("kind", kind_of(F.col("entity"))))
    agreed, waiting, attempt = None, real, 0
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), key, attempt))
        free = drawn.join(real.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        if agreed is not None:
            free = free.join(agreed.select("surrogate"), "surrogate", "left_anti")
        won = saved(free.groupBy("surrogate").agg(F.min(F.struct("entity", "kind")).alias("e")).select("e.entity", "e.kind", "surrogate"))
        agreed = won if agreed is None else agreed.union(won)
        waiting = saved(waiting.join(won.select("entity"), "entity", "left_anti"))
        attempt += 1
        if waiting.isEmpty():
            return agreed


def surname_replaced(text: Column, person: Column) -> Column:
    """The text with later mentions of a person by surname alone replaced like the full name."""
    family = lambda c: F.substring_index(c, " ", -1)
    return F.regexp_replace(text, F.concat(F.lit(r"(?<!\p{L})"), family(person["entity"]), F.lit(r"(?!\p{L})")), family(person["surrogate"]))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Every row of ``documents`` with the personal data in ``text`` replaced.

    All columns stay, and ``replaced`` is added (or overwritten): an array with the kind and
    surrogate of each replacement in text order. Where a text names somebody in full, the surname
    alone is replaced too (not listed again). Rows without personal data, with a
    null or an empty text come back as they are, with an empty array. The same ``key`` gives
    the same surrogates for the same corpus; who lacks it cannot recompute them.
    """
    documents = documents.drop("replaced")
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [F.col(f"row.`{c}`") if c != "text" else F.col("clean").alias("text") for c in documents.columns]
    nothing = F.array().cast("array<struct<kind:string,surrogate:string>>")

    private = documents.where(has_personal_data(text))
    found = saved(
        private.groupBy(F.sha2("text", 256).alias("digest")).agg(F.first(F.regexp_extract_all("text", F.lit(ANY_PATTERN), 0)).alias("entities"))
    )
    mentions = found.select("digest", F.posexplode("entities").alias("place", "entity"))
    agreed = surrogate_table(mentions, key)
    answers = (
        mentions.join(agreed, "entity")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("place", "kind", "surrogate", "entity"))).alias("ranked"))
        .select(
            "digest",
            F.transform("ranked", lambda r: F.struct(r["kind"].alias("kind"), r["surrogate"].alias("surrogate"))).alias("replaced"),
            F.filter("ranked", lambda r: r["kind"] == "name").alias("people"),
        )
    )
    rejoined = F.zip_with(F.split("row.text", ANY_PATTERN, -1), "replaced", lambda part, r: F.concat(part, F.coalesce(r["surrogate"], F.lit(""))))
    changed = (
        private.select(F.struct("*").alias("row"), F.sha2("text", 256).alias("digest"))
        .join(answers, "digest")
        .withColumn("clean", F.aggregate("people", F.array_join(rejoined, ""), surname_replaced))
        .select(*columns, "replaced")
    )
    return documents.where(~has_personal_data(text)).withColumn("replaced", nothing).unionByName(changed)
