"""Personal data in texts replaced by surrogates, with DataFrame functions only.

Found are e-mail addresses, IPv4 addresses, phone, social security, bank account and card
numbers, and names of persons that follow a form of address or begin with a common first name,
with all name words that follow. Each word of such a name is then replaced wherever it stands
alone in the same text with a capital, even if it also has another meaning there.
A surrogate keeps the type and the format: separators, letter case and length of numbers, a
card's valid check digit, an address's last domain label; a name keeps its gender and script.
Book numbers, times in milli-, micro- or nanoseconds and version numbers are no personal data and stay.

Surrogates depend on a secret key and the value alone, so a value is replaced alike wherever it
occurs, also when it is written with other separators or in capitals, and a surname alone as in
the full name. Distinct values get distinct surrogates, and no surrogate equals a value found in
the texts: surrogates that fail either check are drawn again until none is left.

Defined results: null and empty texts stay. Repeated rows and equal texts are replaced alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

# Forms of address and common first names, by gender; some forms of address tell none.
TITLES = {"m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "господин", "г-н"], "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Doña", "госпожа", "г-жа"], "any": ["Dr", "Prof", "Professor", "Doctor", "Rev", "Judge", "Senator", "Captain", "доктор", "профессор"]}
FIRST_NAMES = {
    "m": ["James", "John", "Robert", "Michael", "William", "David", "Thomas", "Daniel", "Peter", "Paul", "Hans", "Klaus", "Jürgen", "Stefan", "Pierre", "Jean", "Michel", "Luis", "Carlos", "José", "Juan", "Kevin", "Brian", "George", "Edward", "Steven", "Kenneth", "Andrew", "Joshua", "Matthew", "Anthony", "Mark", "Donald", "Richard", "Charles", "Joseph", "Christopher", "Timothy", "Jason", "Jeffrey", "Ryan", "Jacob", "Nicholas", "Eric", "Jonathan", "Stephen", "Larry", "Justin", "Scott", "Brandon", "Benjamin", "Samuel", "Gregory", "Patrick", "Alexander", "Mohammed", "Ahmed", "Ali", "Omar", "Wei", "Hiroshi", "Raj", "Amit", "Иван", "Сергей", "Алексей", "Дмитрий"],
    "f": ["Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Sarah", "Anna", "Emma", "Julia", "Petra", "Sabine", "Ursula", "Marie", "Sophie", "Camille", "María", "Carmen", "Lucía", "Ana", "Laura", "Barbara", "Jessica", "Karen", "Lisa", "Nancy", "Betty", "Sandra", "Margaret", "Ashley", "Kimberly", "Emily", "Donna", "Michelle", "Carol", "Amanda", "Melissa", "Deborah", "Stephanie", "Rebecca", "Sharon", "Cynthia", "Kathleen", "Amy", "Angela", "Shirley", "Brenda", "Pamela", "Nicole", "Helen", "Samantha", "Katherine", "Christine", "Rachel", "Olivia", "Alice", "Fatima", "Aisha", "Mei", "Yuki", "Priya", "Ольга", "Мария", "Наталья", "Елена"],
}
# Syllables and endings from which surrogate names are built, by script.
SYLLABLES = {"latin": ["bar", "ben", "cal", "cor", "dan", "del", "fal", "fen", "gar", "hal", "hor", "jan", "kel", "lan", "lor", "mar", "mel", "nor", "pel", "ran", "rol", "sal", "sten", "tar", "tol", "val", "ven", "wal", "wen", "yor", "zan", "zel"],
             "cyrillic": ["бар", "бен", "вал", "вор", "гал", "дан", "дел", "жан", "зел", "зор", "кал", "кор", "лан", "лор", "мар", "мел", "нор", "пел", "рад", "рол", "сал", "сев", "тар", "тол", "фал", "хор", "цел", "чар", "шел", "юр", "яр", "яс"]}
ENDINGS = {"latin": {"m": "us", "f": "ina", "s": "berg"}, "cyrillic": {"m": "ий", "f": "ина", "s": "енко"}}

# Private characters; a text's own marks and escapes are escaped meanwhile, by characters that no pattern takes for part of a word.
_MARK, _ESCAPE, _OWN_ESCAPE, _OWN_MARK = "\ue000", "\ue001", "\ue001\ue002", "\ue001\ue003"
_ANY = lambda words: "|".join(w for own in words.values() for w in own)
_TITLE = rf"(?:{_ANY(TITLES)})\.?"
_PART = r"['’-]\p{L}{2,}+"  # of O'Neil or Jean-Luc, but not the ending of Keller's
_NAME_WORD = rf"\p{{Lu}}(?:\p{{L}}++(?:{_PART})*+|(?:{_PART})++)"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": r"(?=\d)(?<![\d.])(?<!\b[vV])(?<!\b(?i:version|release|build|firmware|v\.)[ :]{1,2})\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "card": r"(?<![\d-])(?!97[89][ -]?\d|1\d{12}(?:\d{3}|\d{6})?+(?!\d))\d(?:[ -]?\d){12,18}(?!\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "name": rf"(?<![\p{{L}}])(?=[\p{{Lu}}гдп])(?:{_TITLE}|{_ANY(FIRST_NAMES)})(?: (?!{_TITLE} ){_NAME_WORD})++",
}
_FOUND = "|".join(PATTERNS.values())


def _pieces(text: Column) -> Column:
    """The text cut at its entities: plain pieces at even places, entities at odd ones."""
    own = F.when(text.rlike(f"[{_MARK}{_ESCAPE}]"), F.replace(F.replace(text, F.lit(_ESCAPE), F.lit(_OWN_ESCAPE)), F.lit(_MARK), F.lit(_OWN_MARK))).otherwise(text)
    return F.split(F.regexp_replace(own, _FOUND, f"{_MARK}$0{_MARK}"), _MARK, -1)


def _with_mentions(pieces: Column, known: Column) -> Column:
    """The pieces cut once more, at words of the text's known names that stand alone."""
    names = F.transform(F.filter(F.map_keys(known), lambda k: k.rlike("^[mfs]:")), lambda k: F.substr(k, F.lit(3)))
    # In descending order a name comes before its own beginning.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?=\p{Lu})(?iu:"), F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|"), F.lit(r")(?!\p{L})"))
    cut = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, p).otherwise(F.regexp_replace(p, pattern, F.lit(f"{_MARK}$0{_MARK}"))))
    return F.when(F.size(names) > 0, F.split(F.array_join(cut, _MARK), _MARK, -1)).otherwise(pieces)


def _restored(text: Column) -> Column:
    return F.when(text.contains(_ESCAPE), F.replace(F.replace(text, F.lit(_OWN_MARK), F.lit(_MARK)), F.lit(_OWN_ESCAPE), F.lit(_ESCAPE))).otherwise(text)


def _atoms(entity: Column) -> Column:
    """What gets a surrogate of its own: an array of (kind, value) with one element, or one for each word of a name."""
    kind = F.when(entity.contains("@"), "email")
    for name in ("ip", "ssn", "phone", "card", "iban"):
        kind = kind.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name)
    plain = F.when(kind.isin("email", "ip"), F.lower(entity)).otherwise(F.upper(F.regexp_replace(entity, r"[^\p{L}\d]", "")))
    gender = F.when(entity.rlike(rf"^(?:(?:{'|'.join(TITLES['f'])})\.?|(?:(?:{'|'.join(TITLES['any'])})\.? )?(?:{'|'.join(FIRST_NAMES['f'])})) "), "f").otherwise("m")
    names = F.split(F.regexp_replace(entity, rf"^{_TITLE} ", ""), " ")
    each = F.transform(names, lambda w, i: F.struct(F.when(i == F.size(names) - 1, "s").otherwise(gender).alias("kind"), F.lower(w).alias("value")))
    return F.when(kind.isNull(), each).otherwise(F.array(F.struct(kind.alias("kind"), plain.alias("value"))))


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10 of a string of digits; 0 if its check digit is right."""
    def part(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + part(i)) % 10


def _surrogate(kind: Column, value: Column, attempt: int, key: str) -> Column:
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    draw = lambda i, n: F.pmod(F.xxhash64(seed, i), F.lit(n)).cast("int")
    letter = lambda i: F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), draw(i, 26) + 1, F.lit(1))

    def shaped(text: Column, letters=letter) -> Column:
        """The text with each letter and digit drawn anew."""
        char = lambda c, i: F.when(c.rlike(r"\d"), draw(i, 10).cast("string")).when(c.rlike(r"\p{L}"), letters(i)).otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), char), "")

    last_label = F.regexp_extract(value, r"\.[^.]*$", 0)
    # After a few clashes an address gets longer, so that there is room for it.
    more = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(max(1, attempt))), lambda i: letter(i + 1000)), "") if attempt > 2 else F.lit("")
    email = F.concat(more, shaped(F.substr(value, F.lit(1), F.length(value) - F.length(last_label))), last_label)
    ip = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (draw(i, 254) + 1).cast("string")), ".")
    kept = F.when(kind == "phone", F.greatest(F.length(value) - 10, F.lit(0))).when(kind == "iban", 4).when(kind == "card", 1).otherwise(0)
    number = F.concat(F.substr(value, F.lit(1), kept), shaped(F.substr(value, kept + 1), lambda i: F.upper(letter(i))))
    front = F.substr(number, F.lit(1), F.length(number) - 1)
    card = F.when(_luhn(value) == 0, F.concat(front, F.pmod(F.lit(10) - _luhn(F.concat(front, F.lit("0"))), F.lit(10)).cast("string"))).otherwise(number)

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        stem = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2 + attempt)), lambda i: F.element_at(syllables, draw(i, len(SYLLABLES[script])) + 1)), "")
        ending = F.when(kind == "m", ENDINGS[script]["m"]).when(kind == "f", ENDINGS[script]["f"]).otherwise(ENDINGS[script]["s"])
        return F.concat(stem, ending)

    named = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind.isin("m", "f", "s"), named).otherwise(number)


def distinct_surrogates(values: DataFrame, key: str, folder: str) -> DataFrame:
    """``kind``, ``value`` and a ``surrogate`` that no other value of the kind has and that is no value itself."""
    done, pending, attempt = None, values, 0
    while True:
        drawn = pending.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), attempt, key))
        first = F.row_number().over(W.partitionBy("kind", "surrogate").orderBy("value")) == 1
        taken = values.select("kind", F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        drawn = drawn.withColumn("ok", first).join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
        drawn = save_table(drawn.select("kind", "value", "surrogate", (F.col("ok") & F.col("taken").isNull()).alias("ok")), f"{folder}/{attempt}")
        good = drawn.where("ok").drop("ok")
        done = good if done is None else done.union(good)
        pending, attempt = drawn.where("not ok").select("kind", "value"), attempt + 1
        if pending.isEmpty():
            return done


def _written(entity: Column, known: Column) -> Column:
    """The entity's surrogate in the entity's own format; ``known`` maps kind:value to surrogates."""
    atoms = _atoms(entity)
    # A name's word that stands alone may be a first name or a surname.
    new = F.transform(atoms, lambda a: F.coalesce(*[F.element_at(known, F.concat_ws(":", kind, a["value"])) for kind in (a["kind"], F.lit("s"), F.lit("f"), F.lit("m"))], a["value"]))
    digits = new[0]
    place = lambda i: F.length(F.regexp_replace(F.substr(entity, F.lit(1), i), r"[^\p{L}\d]", "")) + 1
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike(r"[\p{L}\d]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")
    title = F.regexp_extract(entity, rf"^{_TITLE} ", 0)
    words = F.split(F.substr(entity, F.length(title) + 1), " ")
    cased = F.zip_with(words, new, lambda old, s: F.when((F.length(old) > 1) & (F.upper(old) == old), F.upper(s)).otherwise(F.initcap(s)))
    email = F.when(F.upper(entity) == entity, F.upper(digits)).otherwise(digits)
    kind = atoms[0]["kind"]
    return F.when(kind.isin("email", "ip"), email).when(kind.isin("m", "f", "s"), F.concat(title, F.array_join(cased, " "))).otherwise(number)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "surrogates")
    own = F.struct(*[c for c in docs.columns if c not in ("text", "n_replaced")]).alias("doc")
    rows = docs.select(own, "text", F.coalesce(F.col("text").rlike(_FOUND), F.lit(False)).alias("has"))
    clean = rows.where("not has").select("doc.*", "text", F.lit(0).alias("n_replaced"))
    cut = rows.where("has").select("doc", F.xxhash64("text").alias("key"), _pieces(F.col("text")).alias("pieces"))
    cut = save_table(cut, folder + "/pieces")
    entities = F.filter("pieces", lambda _, i: i % 2 == 1)
    atoms = cut.select("key", F.explode(F.array_distinct(F.flatten(F.transform(entities, _atoms)))).alias("a")).select("key", "a.*").distinct()
    atoms = save_table(atoms, folder + "/values")
    drawn = distinct_surrogates(atoms.select("kind", "value").distinct(), key, folder + "/drawn")
    pair = F.struct(F.concat_ws(":", "kind", "value").alias("k"), F.col("surrogate").alias("v"))
    known = atoms.join(drawn, ["kind", "value"]).groupBy("key").agg(F.map_from_entries(F.collect_list(pair)).alias("known"))
    new = F.transform("pieces", lambda p, i: F.when(i % 2 == 1, _written(p, F.col("known"))).otherwise(p))
    changed = cut.join(known, "key", "left").withColumn("pieces", _with_mentions(F.col("pieces"), F.col("known"))).select("doc.*", _restored(F.array_join(new, "")).alias("text"), F.size(entities).alias("n_replaced"))
    return clean.union(changed)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data. The key here is for this query only; callers pass their own."""
    return replace_personal_data(table(spark, folder, "documents").select("doc_id", "text"), key="documents")
