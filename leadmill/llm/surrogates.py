"""Replacement of personal data and secrets by surrogates of the same kind.

A surrogate is derived from the original and a secret key: the same person,
address or number gets the same surrogate in every document, and nobody
without the key can find the original. It keeps the original's format (length,
punctuation, letter case, digits), a name also its gender and script. If two
originals would share a surrogate, or a surrogate equals an original, one of
them moves on to its next surrogate. Should a format offer too few values, later
surrogates are longer, so every original finds one. A secret of punctuation only
is masked by as many asterisks.

A name is recognised by its title. Where the same document mentions the person
without it, by full name or by one part of it, that mention is replaced too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.columns import bind
from leadmill.operators.lookups import measured_size
from leadmill.session import checkpoint_root

# Replacements that deviate from an entity's first surrogate are broadcast up to this measured size.
MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES = 500_000, 32 << 20

MALE_TITLES = r"Mr\.?|Herr|Monsieur|Señor|Sr\.|г-н|господин"
FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|г-жа|госпожа"

TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}) "
CREDENTIAL = r"(?i:password|passwd|secret|token|api_key) ?[=:] ?[\"']?"

# What is found, as alternatives of one pattern. Each starts at the edge of a
# word or number and never backtracks over it, so long texts take linear time.
ENTITIES = "|".join([
    r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",           # email
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",  # phone
    r"(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)",                                        # phone, no country
    r"(?<![\w.-])(?:1[ .-])?\d{3}(?<gap>[ .-])\d{3}\k<gap>\d{4}(?![\w-])",              # the same without brackets
    r"(?<![\w./-])0(?:\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4}|\d(?:[ .-]\d{2}){4})(?![\w-])",  # phone with a trunk 0
    r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",                                         # social security
    r"(?<![\w.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",                          # payment card
    r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",                                    # IPv4
    r"(?<!\w)[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,3})?(?!\w)",                      # IBAN
    r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",                                                 # access key
    rf"(?<!\w){CREDENTIAL}[^\s\"']{{6,}}",                                            # credential
    rf"(?<!\w){TITLE}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",  # titled name
])
# The part of an entity that tells its kind and stays.
KEPT = rf"^(?:\+\d{{1,3}}|AKIA|[A-Z]{{2}}(?=\d{{2}})|{CREDENTIAL}|{TITLE})"

GIVEN_NAMES = {
    ("male", "latin"): "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Marc Nils Oscar Paul",
    ("female", "latin"): "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Karla Laura Maria Nora Olga Paula",
    ("male", "cyrillic"): "Антон Борис Вадим Глеб Денис Егор Захар Игорь Кирилл Лев Максим Никита Олег Павел Роман Семён",
    ("female", "cyrillic"): "Анна Белла Вера Галина Дарья Ева Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса",
}
SYLLABLES = {
    "latin": "ba der fin gol han jor kel lum mar nov per ros san tor vel win",
    "cyrillic": "ба вер гон дар жил зан кор лом мар нев пол рос сан тур фед чер",
}


def _pick(words: str, seed: Column, salt: Column | int, other_than: Column | None = None) -> Column:
    """One of ``words``, never ``other_than``."""
    options = F.array(*map(F.lit, words.split(" ")))
    if other_than is not None:
        options = F.array_remove(options, other_than)
    return F.get(options, F.pmod(F.xxhash64(seed, F.lit(salt) if isinstance(salt, int) else salt), F.size(options)))


def _disguised(value: Column, seed: Column, attempt: Column) -> Column:
    """``value`` with every letter and digit replaced by a draw of its kind.

    Hexadecimal values stay hexadecimal. From the third attempt on, each one adds a digit.
    """
    is_hex = value.rlike(r"^[0-9a-f\"']*$")

    def draw(char: Column, i: Column) -> Column:
        def of(alphabet: str) -> Column:
            return F.substr(F.lit(alphabet), F.pmod(F.xxhash64(seed, i), F.lit(len(alphabet))) + 1, F.lit(1))
        return (F.when(char.rlike(r"\p{N}"), of("0123456789"))
                .when(is_hex & char.rlike("[a-f]"), of("abcdef"))
                .when(char.rlike("[A-Z]"), of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .when(char.rlike(r"\p{IsCyrillic}"), of("абвгдежзийклмнопрстуфхцчшщъыьэюя"))
                .when(char.rlike(r"\p{L}"), of("abcdefghijklmnopqrstuvwxyz")).otherwise(char))
    more = F.left(F.translate(seed, "abcdef", "012345"), attempt - 1)  # none before the third attempt
    return F.concat(F.array_join(F.transform(F.split(value, ""), draw), ""), more)


def _is_masked(unit: Column) -> Column:
    """Whether nothing in a unit can be drawn anew."""
    return ~F.regexp_replace(unit, F.lit(KEPT), F.lit("")).rlike(r"[\p{L}\p{N}]")


def _units(entity: Column) -> Column:
    """The parts of an entity that get a surrogate of their own.

    A titled name consists of the person, if a given name is there, and of the
    family name after a blank. Titles of one gender count as the same.
    """
    def named(words: Column) -> Column:
        title = F.when(entity.rlike(rf"^(?:{FEMALE_TITLES}) "), "Mrs. ").otherwise("Mr. ")
        family = F.concat(F.lit(" "), F.element_at(words, -1))
        return F.when(F.size(words) > 1, F.array(F.concat(title, F.array_join(words, " ")), family)).otherwise(F.array(family))

    return F.when(entity.rlike(f"^{TITLE}"), bind(
        F.split(F.regexp_replace(entity, F.lit(f"^{TITLE}"), F.lit("")), " "), named)).otherwise(F.array(entity))


def surrogate(unit: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th surrogate of a unit. That of a person changes the given name only."""
    def seeded(value: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 256)

    kept = F.regexp_extract(unit, KEPT, 0)
    rest = F.substr(unit, F.length(kept) + 1)
    octets = [F.pmod(F.xxhash64(seeded(unit), F.lit(i)), F.lit(256)).cast("string") for i in range(3)]
    # Private addresses first, all others from the second attempt on.
    network = F.when(attempt == 0, 10).otherwise(F.pmod(F.xxhash64(seeded(unit), F.lit(3)), F.lit(223)) + 1).cast("string")
    more_digits = F.left(F.translate(seeded(unit), "abcdef", "012345"), attempt - 1)

    def in_script(word: Column, draw: Callable[[str], Column]) -> Column:
        return F.when(word.rlike(r"\p{IsCyrillic}"), draw("cyrillic")).otherwise(draw("latin"))

    def drawn(words: str, seed: Column, n: Column, other_than: Column | None = None) -> Column:
        """``n`` draws joined to one name, so every further attempt has more names to draw from."""
        return F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), n - 1), lambda i: _pick(words, seed, i, other_than)), ""))

    family = F.substr(unit, F.lit(2))
    given = F.substring_index(rest, " ", 1)

    def given_name(gender: str) -> Column:
        return in_script(given, lambda script: drawn(GIVEN_NAMES[gender, script], seeded(given), attempt + 1, given))

    return (F.when(unit.startswith(" "), F.concat(F.lit(" "), in_script(
                family, lambda script: drawn(SYLLABLES[script], seeded(family), attempt + 3))))
            .when(kept.isin("Mr. ", "Mrs. "), F.concat(
                kept, F.when(kept == "Mrs. ", given_name("female")).otherwise(given_name("male")),
                F.lit(" "), F.substring_index(rest, " ", -1)))
            .when(unit.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), F.concat(
                F.concat_ws(".", network, *octets), more_digits))
            .when(unit.contains("@") & (kept == ""), F.concat(
                _disguised(F.substring_index(unit, "@", 1), seeded(unit), attempt), F.lit("@"),
                _pick("example.com example.net example.org", seeded(unit), -1)))
            .when(_is_masked(unit), F.concat(kept, F.repeat(F.lit("*"), F.length(rest))))
            .otherwise(F.concat(kept, _disguised(rest, seeded(unit), attempt))))


def _replacement(entity: Column, key: str, attempts: Column) -> Column:
    """What stands for an entity, from the surrogates of its units."""
    new = F.transform(_units(entity), lambda unit: surrogate(unit, key, F.coalesce(attempts[unit], F.lit(0))))
    # The new given name and the new family name both follow the first blank of their unit.
    return bind(new, lambda n: F.when(entity.rlike(f"^{TITLE}"), F.concat(
        F.regexp_extract(entity, f"^{TITLE}", 0),
        F.array_join(F.transform(n, lambda name: F.get(F.split(name, " "), F.lit(1))), " "))).otherwise(F.get(n, F.lit(0))))


def colliding_entities(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``attempt`` (1 or more) of those whose first surrogate is taken.

    ``entities`` holds each unit of the originals once. Of several with one surrogate, the
    smallest keeps it; none may take a surrogate that is itself an original. Masked units have no part
    in this. All others have more surrogates to draw from with every attempt, so the search ends.
    """
    entities = entities.filter(~_is_masked(F.col("entity")))
    originals = entities.select(F.col("entity").alias("surrogate"))
    moved = None
    current = entities.withColumn("attempt", F.lit(0))
    while True:
        named = current.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt")))
        first = named.groupBy("surrogate").agg(F.min("entity").alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = first.filter("n > 1").select("surrogate", "owner").union(
            originals.join(first, "surrogate", "left_semi").withColumn("owner", F.lit(None).cast("string")))
        losers = (named.join(shared, "surrogate").groupBy("entity", "attempt")
                  .agg(F.min(F.coalesce(F.col("owner") == F.col("entity"), F.lit(False))).alias("stays"))
                  .filter(~F.col("stays")).select("entity", F.lit(1).alias("step")).checkpoint())
        if losers.isEmpty():
            return moved if moved is not None else current.limit(0)
        current = (current.join(losers, "entity", "left")
                   .select("entity", (F.col("attempt") + F.coalesce("step", F.lit(0))).alias("attempt")).checkpoint())
        moved = current.filter("attempt > 0")


def _filled(gaps: Column, new: Column) -> Column:
    """Text of ``gaps`` with the items of ``new`` between them."""
    return F.array_join(F.zip_with(gaps, new, lambda gap, e: F.concat(gap, F.coalesce(e, F.lit("")))), "")


def _known_names(entities: Column, new: Column) -> Column:
    """Names that stand after a title, and their parts, with their surrogates; long ones first."""
    def untitled(name: Column) -> Column:
        return F.regexp_replace(name, F.lit(f"^{TITLE}"), F.lit(""))

    def named(old: Column, new: Column) -> Column:
        return F.struct(F.length(old).alias("size"), old.alias("old"), new.alias("new"))

    titled = F.filter(F.zip_with(entities, new, lambda e, n: F.struct(e.alias("old"), n.alias("new"))),
                      lambda pair: pair["old"].rlike(f"^{TITLE}"))
    names = F.transform(titled, lambda pair: named(untitled(pair["old"]), untitled(pair["new"])))
    parts = F.flatten(F.transform(names, lambda n: F.zip_with(F.split(n["old"], " "), F.split(n["new"], " "), named)))
    return F.sort_array(F.array_distinct(F.concat(names, parts)), asc=False)


def _without_mentions(text: Column, names: Column) -> Column:
    """``text`` with the surrogates of ``names`` wherever one stands as a word."""
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\d_])(?:"), F.array_join(F.transform(names, lambda n: n["old"]), "|"),
                       F.lit(r")(?![\p{L}\p{M}\d_])"))
    return bind(pattern, lambda p: _filled(F.split(text, p, -1), F.transform(
        F.regexp_extract_all(text, p, F.lit(0)),
        lambda mention: F.get(F.filter(names, lambda n: n["old"] == mention), F.lit(0))["new"])))


def _free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores before them as keep them apart from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    prefix = "_"
    while any(prefix + name in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; ``n_chars``, where present, is recounted.

    Texts without findings, null and empty texts stay as they are, and so do
    all other columns, the order of columns and repeated rows.
    """
    checkpoint_root(docs.sparkSession)
    key_name, moved_name = _free_names(docs, "moved_doc", "moved")
    found = F.regexp_extract_all("text", F.lit(ENTITIES), F.lit(0))
    # The findings of every document, to be read again without searching the texts.
    units = (docs.select("doc_id", F.explode(found).alias("entity"))
             .select("doc_id", F.explode(_units(F.col("entity"))).alias("entity")).distinct().checkpoint())
    moved = colliding_entities(units.select("entity").distinct().checkpoint(), key)
    attempts = F.create_map().cast("map<string,int>")
    rows = docs
    if not moved.isEmpty():
        affected = units.join(moved, "entity").checkpoint()
        size = measured_size(affected)
        per_doc = affected.groupBy(F.col("doc_id").alias(key_name)).agg(
            F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias(moved_name))
        if size[0] <= MAX_BROADCAST_ROWS and size[1] <= MAX_BROADCAST_BYTES:
            per_doc = F.broadcast(per_doc)  # so that no text is shuffled for a few collisions
        rows = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col(key_name)), "left")
        attempts = F.coalesce(moved_name, attempts)

    def replaced(entities: Column) -> Column:
        new = F.transform(entities, lambda e: _replacement(e, key, attempts))

        def filled(new: Column) -> Column:
            def with_names(names: Column) -> Column:
                gaps = F.split("text", ENTITIES, -1)
                gaps = F.when(F.size(names) == 0, gaps).otherwise(
                    F.transform(gaps, lambda gap: _without_mentions(gap, names)))
                return _filled(gaps, new)
            return bind(_known_names(entities, new), with_names)
        return F.when(F.size(entities) > 0, bind(new, filled)).otherwise(F.col("text"))

    changed = rows.withColumn("text", bind(found, replaced))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return changed.select(*docs.columns)


def document_surrogates(spark: SparkSession, tables_dir: str, key: str = "rotate-this-key") -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
