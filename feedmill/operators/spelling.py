"""Dictionary-free spelling correction that distinguishes typos from similar valid names.

Many valid names are one character apart, so typos are identified by their unusual character sequences.
A character trigram model is trained on all the names, and a name is treated as a misspelling of a candidate
correction only if

* they are at most two edits apart and contain the same digits, unlike "1st Lane" and "2nd Lane";
* the candidate appears in the same context and is at least as frequent overall; and
* the candidate's model likelihood and frequency together outweigh the prior odds against a typo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from feedmill.functions.text import extract_digits
from feedmill.operators.dedup import keep_first
from feedmill.operators.joins import lookup_join
from feedmill.operators.similarity import edit_distance_join
from feedmill.storage import materialize

# Prior odds against a typo. A substitution could be any of about 30 letters, so each one is that much rarer.
_INDEL_PENALTY = 100
_SUBSTITUTION_PENALTY = 3000

# For a two-character prefix seen fewer times than this, the model mostly backs off to the bigram probability.
_BACKOFF = 10
_UNSEEN_LETTER_PROBABILITY = 0.01


def find_misspellings(usage: DataFrame) -> DataFrame:
    """Return `(name, context, meant)` for the misspelt names in `usage (name, context, uses)`, without nulls.

    A name may be a typo in one context and valid in another. The correction `meant` is never itself a
    misspelling in that context. `usage` is scanned several times, so pass a materialized table.
    """
    names = lookup_join(
        usage.select("name", "context").distinct(),
        _compute_name_weights(usage),
        ["name"],
    )
    names = materialize(names.withColumn("numbers", extract_digits("name")))
    candidates = edit_distance_join(
        names.withColumnsRenamed(
            {"name": "text", "uses": "text_uses", "weight": "text_weight"}
        ),
        names,
        within=["context", "numbers"],
        condition=f"text_uses <= uses AND weight - text_weight > ln({_INDEL_PENALTY})",
    )
    length_diff = "abs(length(text) - length(name))"
    edit_penalty = f"{length_diff} * ln({_INDEL_PENALTY}) + (distance - {length_diff}) * ln({_SUBSTITUTION_PENALTY})"
    log_odds = f"weight - text_weight - ({edit_penalty}) AS log_odds"
    typos = materialize(
        candidates.selectExpr(
            "text AS name", "context", "name AS meant", log_odds
        ).filter("log_odds > 0")
    )
    corrections = lookup_join(
        typos,
        typos.select("name", "context"),
        {"meant": "name", "context": "context"},
        "left_anti",
    )
    return keep_first(
        corrections, ["name", "context"], [desc(F.round("log_odds", 6)), "meant"]
    ).drop("log_odds")


def _compute_name_weights(usage: DataFrame) -> DataFrame:
    """Return `(name, uses, weight)`, where `weight` is ln(uses * the name's probability under a trigram model).

    Counts are leave-one-out, so a typo's own trigram occurrence does not inflate its probability.
    """
    names = usage.groupBy("name").agg(expr("sum(uses) AS uses"))
    names = materialize(names.withColumn("name_id", monotonically_increasing_id()))
    # Keep only the name's id on each trigram row. Repeating the text would be quadratic in the name's length.
    trigrams = names.selectExpr(
        "name_id",
        "explode(regexp_extract_all('  ' || name || ' ', '(?s)(?=(...)).')) AS trigram",
    )

    def count_others_sql(start: int, length: int) -> str:
        return f"(sum(count) OVER (PARTITION BY middle, substr(trigram, {start}, {length})) - 1)"

    bigram_prob = f"({count_others_sql(2, 2)} + {_UNSEEN_LETTER_PROBABILITY}D) / ({count_others_sql(2, 1)} + 1)"
    trigram_prob = f"(count - 1 + {_BACKOFF} * {bigram_prob}) / ({count_others_sql(1, 2)} + {_BACKOFF})"
    model = (
        trigrams.groupBy("trigram")
        .count()
        .selectExpr("*", "substr(trigram, 2, 1) AS middle")
        .repartition("middle")
        .selectExpr("trigram", f"{trigram_prob} AS chance")
    )
    # Spark estimates `trigrams` to be as small as `names`. As the left side of a left join it is never broadcast.
    scored_df = lookup_join(trigrams, materialize(model), ["trigram"], "left")
    log_probs = scored_df.groupBy("name_id").agg(expr("sum(ln(chance)) AS log_chance"))
    return names.join(log_probs, "name_id", "left").selectExpr(
        "name", "uses", "ln(uses) + log_chance AS weight"
    )
