"""Lexicon-based sentiment scoring as a Spark job.

Scores follow the rule-based method of Hutto and Gilbert (ICWSM 2014): token valences from a
lexicon, adjusted by capitals, preceding degree words and negators, the word "but", and
exclamation and question marks, then normalised into a compound score and three shares.

Rules, per text:

1. Split on white space. Strip leading and trailing ASCII punctuation from a token unless two
   or fewer characters would remain (which keeps emoticons). Drop one-character tokens.
2. A token's valence is its lower-cased lexicon entry; unknown tokens and degree words (boosters,
   dampeners) score 0. Steps 3 to 6 only change non-zero valences.
3. If some but not all tokens are upper case, an upper-case token moves 0.733 away from 0.
4. For d = 1, 2, 3, the token d places back, when it is not in the lexicon: a booster adds
   0.293 in the direction of the valence, a dampener subtracts it (plus 0.733 more in the
   valence's direction when the degree word itself is upper case as in step 3), weighted
   1, 0.95, 0.9 by distance;
5. ... and right after, if that token is a negator (a listed word or one containing "n't"), the
   valence is multiplied by -0.74.
6. Valences before the first "but" are halved; those after it are multiplied by 1.5.
7. Emphasis e: 0.292 per "!" (at most four), plus 0.18 per "?" when there are two or three,
   or 0.96 when there are more.
8. s = sum of valences, moved e away from 0; compound = s / sqrt(s^2 + 15), to four places.
9. Positive mass = sum of (v + 1) over positive valences, negative mass = sum of (1 - v) over
   negative ones, neutral mass = number of zeros; e is added to the strictly larger of the
   first two. Shares are the masses over their total, to three places. No tokens: all zero.

Plan. Tokenising and the per-text flags (capital difference, position of "but", emphasis)
are array expressions on the text's own row. Each token is then emitted together with the
three tokens before it, so that every token row carries its whole context; lexicon lookups
are hash joins against the lexicon, of which only tokens with a valence pass more than the first; and the final valence of each token is
computed independently. The lexicon joins are left to the optimizer: Catalyst broadcasts the
lexicon when its estimated size is under the broadcast threshold, and adaptive execution
checks the measured size again at run time, so a lexicon too large to broadcast falls back to
a shuffle join instead of failing. The per-text sums are plain partial aggregates: every map task
reduces its texts to one row each before the only shuffle, however long a text is.
Valences are summed exactly, as integer multiples of 1e-9, so the sign tests in steps 8 and 9
never depend on the order in which a cluster adds them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.parsing import SPACE, strip_space

# Rule constants of the scoring method (Hutto and Gilbert, 2014).
BOOSTER_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_FACTOR = -0.74
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96
NORMALISATION_ALPHA = 15.0

SCORE_COLUMNS = ["compound", "positive", "negative", "neutral"]

# Token valences are summed as whole numbers of 1e-9 (VALENCE_SCALE units per 1.0).
VALENCE_SCALE = 1_000_000_000


def lexicon_valences(lexicon: DataFrame) -> DataFrame:
    """One ``valence`` per ``token``, lower-cased and without surrounding white space; of several
    valences, the smallest, so the choice is repeatable."""
    tokens = lexicon.select(F.lower(strip_space(F.col("token"))).alias("token"), "valence")
    return tokens.groupBy("token").agg(F.min("valence").alias("valence"))


def scoring_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``token`` (lower case, unique), ``valence`` (NULL when not in the lexicon) and ``kind``.

    Valences are those of ``lexicon_valences``. Modifier words are attached by ``kind`` (booster, dampener or negator), added as their own rows when
    the lexicon lacks them.
    """
    mods = (
        modifiers.select(F.lower(strip_space(F.col("word"))).alias("token"), "kind")
        .groupBy("token")
        .agg(F.min("kind").alias("kind"))
    )
    return lexicon_valences(lexicon).join(mods, "token", "full_outer")


def load_lexicon(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """The scoring table as published: modifier words missing from the lexicon get valence 0."""
    table = scoring_table(lexicon, modifiers)
    return table.select("token", F.coalesce(F.col("valence"), F.lit(0.0)).alias("valence"), "kind")


STRIP_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"


def _is_upper(tok: Column) -> Column:
    """At least one cased character, and no lower-case one."""
    return (F.upper(tok) == tok) & (F.lower(tok) != tok)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def clean_token(tok: Column) -> Column:
    """A token without leading and trailing ASCII punctuation, unless two or fewer characters
    would remain; then the token as it was."""
    stripped = F.regexp_replace(tok, STRIP_PUNCTUATION, "")
    return F.when(F.length(stripped) <= 2, tok).otherwise(stripped)


def raw_tokens(text: Column) -> Column:
    """White-space separated tokens longer than one character.

    A cleaned token keeps at least its two-character original, so a token is dropped exactly
    when it is a single character to begin with; cleaning can then wait until the tokens are
    rows, where it runs in generated code. Stripping punctuation never changes whether a token
    is upper case either, since punctuation has no case.
    """
    return F.filter(F.split(text, f"{SPACE}+"), lambda t: F.length(t) > 1)


def tokenize(text: Column) -> Column:
    """Step 1: the text's cleaned tokens, in order."""
    return F.transform(raw_tokens(text), clean_token)


def emphasis(text: Column) -> Column:
    """Step 7: the punctuation emphasis of a text."""
    excl = F.least(_count_char(text, "!"), F.lit(MAX_EXCLAMATIONS)) * F.lit(EXCLAMATION_STEP)
    q = _count_char(text, "?")
    quest = F.when(q > 3, F.lit(QUESTION_MAX)).when(q > 1, q * F.lit(QUESTION_STEP)).otherwise(F.lit(0.0))
    return F.coalesce(excl + quest, F.lit(0.0))


def _token_rows(docs: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """One row per token with its position, its three predecessors and the text's flags.

    The predecessors come from the token array shifted by one, two and three places and zipped
    with it, so each token row is built in linear time and carries only its own context.
    """
    with_tokens = docs.select(*keys, raw_tokens(F.col(text_col)).alias("_toks"), emphasis(F.col(text_col)).alias("_e"))
    with_tokens = with_tokens.withColumn("_n", F.coalesce(F.size("_toks"), F.lit(0)))
    t, n = F.col("_toks"), F.size(F.col("_toks"))
    n_upper = F.size(F.filter(t, _is_upper))
    is_but = F.transform(
        t, lambda x: F.lower(x).contains("but") & (F.lower(clean_token(x)) == F.lit("but"))
    )
    null_token = F.lit(None).cast("string")

    def shifted(d: int) -> Column:
        return F.slice(F.concat(F.array_repeat(null_token, d), t), 1, n)

    flags = with_tokens.select(
        *keys,
        "_e",
        "_n",
        ((n_upper > 0) & (n_upper < n)).alias("_capdiff"),
        (F.array_position(is_but, True) - 1).alias("_but"),
        F.arrays_zip(
            t.alias("_r0"), shifted(1).alias("_r1"), shifted(2).alias("_r2"), shifted(3).alias("_r3")
        ).alias("_ctx"),
    )
    rows = flags.select(*keys, "_e", "_n", "_capdiff", "_but", F.posexplode_outer("_ctx").alias("_pos", "_c"))
    return rows.select(
        *keys, "_e", "_n", "_capdiff", "_but", "_pos", *[F.col(f"_c._r{d}").alias(f"_r{d}") for d in range(4)]
    ).withColumn("_t0", clean_token(F.col("_r0")))


def _lookup(rows: DataFrame, table: DataFrame, d: int, only_if: Column | None = None) -> DataFrame:
    """Attach the lexicon entry of the token ``d`` places back (0: the token itself).

    With ``only_if``, other rows get no entry and skip the hash probe (a NULL key never matches);
    the context token is also cleaned only for those rows.
    """
    entry = table.select(
        F.col("token").alias(f"_k{d}"),
        F.col("valence").alias(f"_v{d}"),
        F.col("kind").alias(f"_kind{d}"),
    )
    if d > 0:
        cleaned = clean_token(F.col(f"_r{d}"))
        rows = rows.withColumn(f"_t{d}", F.when(only_if, cleaned) if only_if is not None else cleaned)
    rows = rows.withColumn(f"_l{d}", F.lower(F.col(f"_t{d}")))
    return rows.join(entry, F.col(f"_l{d}") == F.col(f"_k{d}"), "left").drop(f"_k{d}", f"_l{d}")


def _base_valence(rows: DataFrame) -> DataFrame:
    """Step 2: lexicon valence, 0 for unknown tokens and degree words; ``_nz`` flags non-zero."""
    base = F.when(F.col("_v0").isNull() | F.col("_kind0").isin("booster", "dampener"), F.lit(0.0)).otherwise(
        F.col("_v0")
    )
    return rows.withColumn("_v", base).withColumn("_nz", F.col("_v") != 0)


def _with_token_valence(rows: DataFrame) -> DataFrame:
    """Steps 2 to 6 for each token row, as DOUBLE column ``_v``.

    Each step is its own column: the running valence is read several times per step, and
    nesting the steps into one expression would grow it exponentially.
    """
    cap = F.col("_capdiff")
    v = F.col("_v")
    nonzero = F.col("_nz")
    rows = rows.withColumn(
        "_v", F.when(nonzero & _is_upper(F.col("_t0")) & cap, v + F.signum(v) * F.lit(CAPS_STEP)).otherwise(v)
    )
    for d, weight in zip((1, 2, 3), DISTANCE_WEIGHTS):
        tok, kind = F.col(f"_t{d}"), F.col(f"_kind{d}")
        applies = nonzero & tok.isNotNull() & F.col(f"_v{d}").isNull()
        step = (
            F.when(kind == "booster", F.lit(BOOSTER_STEP))
            .when(kind == "dampener", F.lit(-BOOSTER_STEP))
            .otherwise(F.lit(0.0))
        )
        rows = rows.withColumn("_s", F.when(v < 0, -step).otherwise(step))
        s = F.col("_s")
        rows = rows.withColumn(
            "_s",
            F.when(
                (s != 0) & _is_upper(tok) & cap,
                F.when(v > 0, s + F.lit(CAPS_STEP)).otherwise(s - F.lit(CAPS_STEP)),
            ).otherwise(s),
        )
        rows = rows.withColumn("_v", F.when(applies, v + F.col("_s") * F.lit(weight)).otherwise(v))
        negator = (kind == "negator") | F.lower(tok).contains("n't")
        rows = rows.withColumn("_v", F.when(applies & negator, v * F.lit(NEGATION_FACTOR)).otherwise(v))
    but, pos = F.col("_but"), F.col("_pos")
    return rows.withColumn(
        "_v",
        F.when(nonzero & (but >= 0) & (pos < but), v * F.lit(BEFORE_BUT))
        .when(nonzero & (but >= 0) & (pos > but), v * F.lit(AFTER_BUT))
        .otherwise(v),
    )


def score_texts(docs: DataFrame, keys: list[str], text_col: str, table: DataFrame) -> DataFrame:
    """``keys`` plus compound, positive, negative and neutral for every row of ``docs``.

    ``keys`` must identify a row of ``docs``; ``table`` is a ``scoring_table``. An empty or
    NULL text keeps its row and scores four zeros.
    """
    rows = _base_valence(_lookup(_token_rows(docs, keys, text_col), table, 0))
    # Most tokens have no valence and only count. The first one stays in any case and stands for the text.
    rows = rows.where(F.col("_nz") | (F.coalesce("_pos", F.lit(0)) == 0))
    for d in (1, 2, 3):
        rows = _lookup(rows, table, d, only_if=F.col("_nz"))
    rows = _with_token_valence(rows)
    # Valences as whole numbers of 1e-9: exact, order-independent sums in 64-bit
    # integers (decimal sums of this width would fall back to arbitrary-precision objects).
    scaled = F.round(F.col("_v") * F.lit(VALENCE_SCALE)).cast("bigint")
    per_token = rows.select(*keys, "_e", "_n", scaled.alias("_vd"))
    vcol = F.col("_vd")
    one = F.lit(VALENCE_SCALE)
    sums = per_token.groupBy(*keys, "_e", "_n").agg(
        F.sum(vcol).alias("_sum"),
        F.sum(F.when(vcol > 0, vcol + one).otherwise(F.lit(0))).alias("_pm"),
        F.sum(F.when(vcol < 0, one - vcol).otherwise(F.lit(0))).alias("_nm"),
        (F.col("_n") - F.count_if(vcol != 0)).alias("_zeros"),
    )
    return sums.select(*keys, *_final_scores()).fillna(0.0, SCORE_COLUMNS)


def _final_scores() -> list[Column]:
    """Steps 8 and 9 from the per-text sums."""
    e = F.col("_e")
    total_sum = F.col("_sum")
    s = total_sum.cast("double") / F.lit(float(VALENCE_SCALE))
    s = F.when(total_sum > 0, s + e).when(total_sum < 0, s - e).otherwise(s)
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(NORMALISATION_ALPHA))))
    pm, nm = F.col("_pm"), F.col("_nm")
    pm_d = pm.cast("double") / F.lit(float(VALENCE_SCALE))
    nm_d = nm.cast("double") / F.lit(float(VALENCE_SCALE))
    pmass = F.when(pm > nm, pm_d + e).otherwise(pm_d)
    nmass = F.when(pm < nm, nm_d + e).otherwise(nm_d)
    total = pmass + nmass + F.col("_zeros").cast("double")
    has = F.col("_n") > 0
    return [
        F.when(has, F.round(compound, 4)).otherwise(F.lit(0.0)).alias("compound"),
        F.when(has, F.round(F.abs(pmass / total), 3)).otherwise(F.lit(0.0)).alias("positive"),
        F.when(has, F.round(F.abs(nmass / total), 3)).otherwise(F.lit(0.0)).alias("negative"),
        F.when(has, F.round(F.abs(F.col("_zeros") / total), 3)).otherwise(F.lit(0.0)).alias("neutral"),
    ]
