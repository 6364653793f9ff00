"""Finds benchmark passages in documents, also when their names and numbers were changed.

Texts are turned into templates: numbers, names and units of measure become typed
placeholders, and case and punctuation are dropped. Windows of five template words are
joined on their hash, once with placeholders for names and once with the names as they are
spelled, as a text in lower case does not show its names. A document leaks an item when it holds at least 0.8 of the item's
windows and either 0.8 of them word for word, or the placeholders were filled
consistently: where the item repeats a name, the document repeats the name that stands
for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.joins import bounded_broadcast
from cloudspend.llm.text import numbered, once, split_words, stored, with_shingles

WINDOW = 5
MIN_SHARE = 0.8
# A window needs this many words that are no placeholders to tell texts apart.
MIN_LITERAL = 2

# Placeholders are private-use characters, which ordinary text does not hold.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec secs min mins h hr hrs ms hz khz mhz ghz kb mb gb tb "
    "w kw mw kwh v a j kj cal kcal pa kpa bar c f k usd eur gbp dollars euros pounds cents seconds minutes hours "
    "days weeks months years meters metres kilometers kilometres miles feet inches grams kilograms liters litres percent"
)

DOCUMENT, ITEM = ["doc_id", "version"], ["item_id", "item_version"]


def template(text: Column) -> Column:
    """Words of the text with placeholders; as many as `slot_values` gives.

    A name is a capitalised word that does not start a sentence. It follows its placeholder.
    """
    text = F.regexp_replace(text, f"[{NAME}{NUMBER}{UNIT}]", "")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[^\s.!?:]\s\p{Lu})[\p{L}\p{M}'’-]*", f"{NAME}$0")
    text = F.regexp_replace(text, r"\p{Nd}+(?:[.,:/]\p{Nd}+)*", NUMBER)
    text = F.regexp_replace(text, rf"({NUMBER}\s?){NAME}?(?i:{UNITS.replace(' ', '|')})(?![\p{{L}}\p{{M}}])", f"$1{UNIT}")
    return split_words(F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{M}}{NAME}{NUMBER}{UNIT}\s]+", "")))


def slot_values(text: Column) -> Column:
    """Words of the text as they stand, without case and punctuation."""
    return split_words(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}\s]+", "")))


def _is_slot(word: Column) -> Column:
    return word.rlike(f"[{NAME}{NUMBER}{UNIT}]")


def _with_windows(texts: DataFrame) -> DataFrame:
    """Adds the hashes of the windows of `_words`: `_masked` without and `_spelled` with the names."""
    name = lambda word: F.startswith(word, F.lit(NAME))
    masked = F.transform("_words", lambda word: F.when(name(word), NAME).otherwise(word))
    spelled = F.transform("_words", lambda word: F.when(name(word), F.substring(word, 2, 1 << 30)).otherwise(word))
    texts = with_shingles(texts.withColumn("_names_masked", masked), "_names_masked", "_masked")
    return with_shingles(texts.withColumn("_names_spelled", spelled), "_names_spelled", "_spelled")


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with the windows that count, the places of their slots and their words."""
    words = F.col("_words")
    literal = lambda i: F.size(F.filter(F.slice(words, i + 1, WINDOW), lambda word: ~_is_slot(word))) >= MIN_LITERAL
    windows = F.transform("_masked", lambda h, i: F.struct(F.array_distinct(F.array(h, F.get("_spelled", i))).alias("hashes"), i.alias("at")))
    slots = F.filter(F.transform(words, lambda word, i: F.when(_is_slot(word), i)), lambda i: i.isNotNull())
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_version"), "text").distinct()
    return (
        _with_windows(items.withColumn("_words", template(F.col("text"))))
        .select(*ITEM, F.filter(windows, lambda w: literal(w["at"])).alias("windows"), slots.alias("slots"), slot_values(F.col("text")).alias("item_words"))
    )


def _alignments(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents holding enough of an item's windows, with all alignments of the two.

    `shift` is the distance between the item's words and the document's words, and `at`
    are the item's windows found at that distance.
    """
    wanted = items.select(*ITEM, F.size("windows").alias("n_windows"), F.explode("windows").alias("w")).select(*ITEM, "n_windows", "w.at", F.explode("w.hashes").alias("hash"))
    words = documents.select("doc_id", F.xxhash64("text").alias("version"), template(F.col("text")).alias("_words"))
    # Windows without names have one hash, so the second half is mostly null.
    hashes = F.concat("_masked", F.zip_with("_masked", "_spelled", lambda masked, spelled: F.when(masked != spelled, spelled)))
    places = _with_windows(words).select("doc_id", "version", F.size("_masked").alias("n_places"), numbered(hashes, "number", "hash"))
    place = F.col("number") % F.greatest("n_places", F.lit(1))
    found = places.join(bounded_broadcast(wanted, wanted.count()), "hash")
    aligned = found.groupBy(*DOCUMENT, *ITEM, "n_windows", (place - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("at"))
    return (
        aligned.groupBy(*DOCUMENT, *ITEM, "n_windows")
        .agg(F.collect_list(F.struct("shift", "at")).alias("alignments"))
        .withColumn("share", F.size(F.array_distinct(F.flatten("alignments.at"))) / F.col("n_windows"))
        .filter(F.col("share") >= MIN_SHARE)
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, share of the item found, changed (other names or numbers) and version.

    One row per distinct document text and leaked item; `version` is the text's xxhash64.
    Null and empty texts leak nothing, and items shorter than a window, or made of
    placeholders alone, are never found. Repeated rows count once, and other columns of
    both tables are ignored.
    """
    items = stored(_benchmark_items(benchmark), "benchmark-items")
    found = stored(_alignments(documents, items), "benchmark-matches")
    n_found = lambda alignment: F.size(alignment["at"])
    # An item with words put in between has no alignment with all its windows; then the best ones count.
    enough = F.least(F.col("n_windows") * MIN_SHARE, F.array_max(F.transform("alignments", n_found)))

    def fillings(words: Column, alignment: Column) -> Column:
        covered = lambda k: F.exists(alignment["at"], lambda start: (start <= k) & (k < start + WINDOW))
        filled = lambda k: F.struct(F.get("item_words", k).alias("item"), F.get(words, k + alignment["shift"].cast("int")).alias("doc"))
        return F.array_distinct(F.transform(F.filter("slots", covered), filled))

    def compared(words: Column) -> Column:
        """Number of windows found word for word, and whether an alignment's slots are filled consistently."""
        window = lambda array, start: F.slice(array, (start + 1).cast("int"), WINDOW)
        literal = lambda a: F.filter(a["at"], lambda at: window("item_words", at) == window(words, at + a["shift"]))
        filled = F.transform(F.filter("alignments", lambda a: n_found(a) >= enough), lambda a: fillings(words, a))
        return F.struct(
            F.size(F.array_distinct(F.flatten(F.transform("alignments", literal)))).alias("literal"),
            F.exists(filled, lambda pairs: F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda f: f["item"])))).alias("consistent"),
        )

    texts = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_version"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return (
        texts.join(found, same)
        .join(items.select(*ITEM, "slots", "item_words"), ITEM)
        .withColumn("compared", once(slot_values(F.col("text")), compared))
        .withColumn("literal_share", F.col("compared.literal") / F.col("n_windows"))
        .filter(F.col("compared.consistent") | (F.col("literal_share") >= MIN_SHARE))
        .select("doc_id", "item_id", "share", (F.col("literal_share") < F.col("share")).alias("changed"), "version")
        .distinct()
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    leaks = stored(find_leaks(documents, benchmark), "leaks").select(F.col("doc_id").alias("leaking_id"), "version")
    # The columns stay in a struct until the end, so none can clash with those added here.
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("leaking_id")) & (F.col("hash") == F.col("version"))
    return rows.join(leaks, same, "left_anti").select("document.*")
