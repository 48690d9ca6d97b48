"""Grading timed multiple-choice exams from their event logs.

Inputs:

* a question bank ``question_id, question, option1..option6, answer``, where
  options are lettered A to F by column and the answer is a letter;
* ``attempts``: one timed sitting over the whole bank, with its time limit;
* ``exam_events``: what each candidate did, numbered by ``seq`` within the
  attempt: ``view``, ``answer`` (with a chosen letter, possibly none), ``flag``
  (toggles a review flag) and ``submit``.

An event counts when it comes no later than the attempt's first submit and no
later than one second before the limit, since the clock shows whole seconds
left and the attempt ends when it shows none. A question's response is the
choice of its last counted ``answer`` event; unanswered questions are wrong.

The bank is a small dimension table and is joined by broadcast; events are
grouped by attempt, which is small and bounded by one sitting, and every
aggregation combines partially on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.functions.text import is_blank, strip_ws, upper_key
from tallyspark.functions.timing import (
    BAND_ORDER, UNTIMED_LIMIT_S, band, mmss, seconds_left, time_taken_seconds, urgency,
    utc_timestamp,
)

OPTION_COLUMNS = [f"option{i}" for i in range(1, 7)]
# Option letters by column position: option1 is A through option6 is F.
OPTION_LABELS = "ABCDEF"
PREVIEW_CHARS = 60
NOT_ANSWERED = "Not Answered"


class EmptyBankError(ValueError):
    """No usable question remains in the bank."""


class InvalidBankError(ValueError):
    """The bank lacks required columns or has too many options."""


# ---------------------------------------------------------------- the bank

def validate_bank_columns(questions: DataFrame) -> list[str]:
    """Check the bank has question, answer and two or more option columns."""
    cols = [c.strip().lower() for c in questions.columns]
    for required in ("question", "answer"):
        if required not in cols:
            raise InvalidBankError(f"question bank lacks the '{required}' column")
    options = [c for c in cols if c.startswith("option")]
    if len(options) < 2:
        raise InvalidBankError("question bank needs at least two option columns")
    extra = [c for c in options if c not in OPTION_COLUMNS]
    if extra:
        filled = questions.toDF(*cols).where(F.greatest(*[~is_blank(c) for c in extra], F.lit(False)))
        if not filled.isEmpty():
            raise InvalidBankError("question bank has a filled option beyond the sixth (F)")
    return [c for c in OPTION_COLUMNS if c in cols]


def clean_questions(questions: DataFrame) -> DataFrame:
    """Usable questions: both question text and answer key present (blank counts as present)."""
    return questions.where(F.col("question").isNotNull() & F.col("answer").isNotNull())


def require_questions(bank: DataFrame) -> int:
    """Refuse an empty bank; return its size."""
    size = bank.count()
    if size == 0:
        raise EmptyBankError("the question bank has no usable question")
    return size


def load_question_bank(questions: DataFrame) -> DataFrame:
    """Usable questions with their normalised key and number of real options."""
    options = validate_bank_columns(questions)
    bank = clean_questions(questions.toDF(*[c.strip().lower() for c in questions.columns]))
    n_options = sum((F.when(~is_blank(c), 1).otherwise(0) for c in options), F.lit(0))
    return bank.select("question_id", "question",
                       upper_key("answer").alias("answer_key"),
                       n_options.cast("int").alias("n_options"))


def question_options(bank: DataFrame) -> DataFrame:
    """One row per real option: ``question_id, label, text``.

    A blank cell is skipped and later letters do not shift.
    """
    present = [c for c in OPTION_COLUMNS if c in bank.columns]
    cells = F.array(*[F.struct(F.lit(OPTION_LABELS[OPTION_COLUMNS.index(c)]).alias("label"),
                               strip_ws(c).alias("text")) for c in present])
    real = F.filter(cells, lambda o: o["text"].isNotNull() & (o["text"] != F.lit("")))
    return bank.select("question_id", F.inline(real))


def bank_positions(bank: DataFrame) -> DataFrame:
    """Each usable question's 0-based place in bank order, and the bank size."""
    w = Window.orderBy("question_id")
    return bank.select("question_id",
                       (F.row_number().over(w) - 1).cast("int").alias("position"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("bank_size"))


# ---------------------------------------------------------------- papers

# Seconds allowed per question when an exam is timed.
MIN_SECONDS_PER_QUESTION = 10
MAX_SECONDS_PER_QUESTION = 300
DEFAULT_SECONDS_PER_QUESTION = 30


def new_attempts(sittings: DataFrame, bank_size: int,
                 seconds_per_question: int | None = DEFAULT_SECONDS_PER_QUESTION) -> DataFrame:
    """Attempts for new sittings (``attempt_id, candidate_id, started_at``).

    The limit is the bank size times the seconds per question (10 to 300), or
    the untimed limit when ``seconds_per_question`` is None.
    """
    if seconds_per_question is None:
        limit = UNTIMED_LIMIT_S
    elif MIN_SECONDS_PER_QUESTION <= seconds_per_question <= MAX_SECONDS_PER_QUESTION:
        limit = bank_size * seconds_per_question
    else:
        raise ValueError(f"seconds per question must be {MIN_SECONDS_PER_QUESTION} to "
                         f"{MAX_SECONDS_PER_QUESTION}, not {seconds_per_question}")
    return sittings.select("attempt_id", "candidate_id", "started_at",
                           F.lit(limit).cast("long").alias("limit_s"))


def start_attempts(attempts: DataFrame, bank: DataFrame) -> DataFrame:
    """Every attempt's paper: all usable questions in bank order, positions from 0.

    One attempt's paper is one array of question ids, held in a single row and
    exploded per attempt.
    """
    paper = bank.agg(F.array_sort(F.collect_list("question_id")).alias("paper"))
    return (attempts.select("attempt_id")
            .crossJoin(paper)
            .select("attempt_id", F.posexplode("paper").alias("position", "question_id"))
            .select("attempt_id", F.col("position").cast("int"), "question_id"))


def shuffle_papers(papers: DataFrame, seed: int) -> DataFrame:
    """Reorder each paper reproducibly and renumber positions from 0.

    The order is a hash of (seed, attempt, question), so it depends on nothing
    else: a rerun or a different partitioning gives the same papers.
    """
    key = F.xxhash64(F.lit(seed), F.col("attempt_id"), F.col("question_id"))
    w = Window.partitionBy("attempt_id").orderBy(key, F.col("question_id"))
    return papers.select("attempt_id", (F.row_number().over(w) - 1).cast("int").alias("position"),
                         "question_id")


# ---------------------------------------------------------------- which events count

def classify_events(attempts: DataFrame, exam_events: DataFrame, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct event with ``reason``: NULL when it counts, else why not.

    With ``kinds``, events of other kinds are left out in the scan already; submits
    stay, since they decide what counts.

    Reasons, first that applies: ``unknown_attempt``, ``after_submit`` (later
    than the attempt's first submit) and ``past_deadline`` (more than
    ``limit_s - 1`` seconds in).

    Events are hash-partitioned by attempt once; removing repeated deliveries,
    finding each attempt's first submit (a window over the attempt) and every
    per-attempt or per-question aggregation downstream reuse that partitioning.
    An attempt is one sitting, so no partition key grows with the data.
    """
    if kinds:
        exam_events = exam_events.where(F.col("kind").isin(*kinds, "submit"))
    events = (exam_events.repartition("attempt_id")
              .dropDuplicates(["attempt_id", "seq"])
              .withColumn("_first_submit", F.min(F.when(F.col("kind") == "submit", F.col("seq")))
                          .over(Window.partitionBy("attempt_id"))))
    limits = attempts.select("attempt_id", F.col("limit_s").alias("_limit_s"))
    joined = events.join(limits, "attempt_id", "left")
    reason = (F.when(F.col("_limit_s").isNull(), F.lit("unknown_attempt"))
              .when(F.col("seq") > F.col("_first_submit"), F.lit("after_submit"))
              .when(F.col("elapsed_ms") > (F.col("_limit_s") - 1) * 1000, F.lit("past_deadline")))
    return joined.withColumn("reason", reason).drop("_limit_s", "_first_submit")


EVENT_COLUMNS = ["attempt_id", "seq", "elapsed_ms", "kind", "question_id", "choice"]


def accepted_events(attempts: DataFrame, exam_events: DataFrame, kinds: tuple[str, ...] = ()) -> DataFrame:
    """The events grading uses, one row per distinct event; with ``kinds``, only those and submits."""
    return classify_events(attempts, exam_events, kinds).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_events(attempts: DataFrame, exam_events: DataFrame) -> DataFrame:
    """The events grading ignores, with the reason."""
    return (classify_events(attempts, exam_events).where(F.col("reason").isNotNull())
            .select("attempt_id", "seq", "kind", "reason"))


def _on_bank(accepted: DataFrame, bank: DataFrame) -> DataFrame:
    return accepted.join(bank.select("question_id"), "question_id", "left_semi")


# ---------------------------------------------------------------- per question state

def question_states(accepted: DataFrame, bank: DataFrame) -> DataFrame:
    """What each attempt did on each usable question it touched, in one aggregation.

    Columns: ``touches`` (views and answers), ``choice`` (of the last
    answer), ``flags`` (flag events), ``views`` and ``last_seq`` (its last
    counted event). Latest answers, flags, visits, palette status and
    progress all derive from these rows, so the events are read once.
    """
    on_bank = _on_bank(accepted.where(F.col("question_id").isNotNull()), bank)
    return on_bank.groupBy("attempt_id", "question_id").agg(
        F.count_if(F.col("kind").isin("view", "answer")).alias("touches"),
        F.max_by("choice", F.when(F.col("kind") == "answer", F.col("seq"))).alias("choice"),
        F.count_if(F.col("kind") == "flag").alias("flags"),
        F.count_if(F.col("kind") == "view").alias("views"),
        F.max("seq").alias("last_seq"))


def latest_answers(accepted: DataFrame, bank: DataFrame) -> DataFrame:
    """Each visited question with its last choice, NULL if visited without choosing.

    A row exists once a question is viewed or answered; its choice is that of
    the highest-seq ``answer`` event, so a later view does not erase it.
    """
    touched = _on_bank(accepted, bank).where(F.col("kind").isin("view", "answer"))
    answer_seq = F.when(F.col("kind") == "answer", F.col("seq"))
    return (touched.groupBy("attempt_id", "question_id")
            .agg(F.max_by("choice", answer_seq).alias("choice")))


def flagged_questions(accepted: DataFrame, bank: DataFrame) -> DataFrame:
    """Questions left flagged after all toggles (an odd number of flag events)."""
    flags = _on_bank(accepted, bank).where(F.col("kind") == "flag")
    return (flags.groupBy("attempt_id", "question_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") % 2 == 1).select("attempt_id", "question_id"))


def visit_counts(papers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Views per paper question, 0 included."""
    views = (accepted.where(F.col("kind") == "view")
             .groupBy("attempt_id", "question_id").agg(F.count(F.lit(1)).alias("views")))
    return (papers.join(views, ["attempt_id", "question_id"], "left")
            .select("attempt_id", "question_id",
                    F.coalesce(F.col("views"), F.lit(0)).cast("long").alias("views")))


def question_status(papers: DataFrame, latest: DataFrame, flagged: DataFrame) -> DataFrame:
    """Palette status per paper question: flagged, answered (visited) or not answered."""
    f = flagged.select("attempt_id", "question_id", F.lit(True).alias("_flagged"))
    v = latest.select("attempt_id", "question_id", F.lit(True).alias("_visited"))
    joined = papers.join(f, ["attempt_id", "question_id"], "left").join(v, ["attempt_id", "question_id"], "left")
    status = (F.when(F.col("_flagged"), F.lit("flagged"))
              .when(F.col("_visited"), F.lit("answered"))
              .otherwise(F.lit("not_answered")))
    return joined.select("attempt_id", "question_id", status.alias("status"))


def attempt_progress(attempts: DataFrame, bank: DataFrame, states: DataFrame) -> DataFrame:
    """Attempted, selected, skipped and flagged counts, and progress through the paper.

    ``states`` comes from ``question_states``. Progress is
    ``(position + 1) / total`` at the question of the attempt's last counted
    event that names a usable question.
    """
    touched = F.col("touches") > 0
    per_attempt = states.groupBy("attempt_id").agg(
        F.count_if(touched).alias("attempted"),
        F.count_if(touched & F.col("choice").isNotNull()).alias("selected"),
        F.count_if(F.col("flags") % 2 == 1).alias("flagged"),
        F.max_by("question_id", "last_seq").alias("_last_q"))
    positions = bank_positions(bank)
    with_progress = (per_attempt.join(positions, per_attempt["_last_q"] == positions["question_id"], "left")
                     .select("attempt_id", "attempted", "selected", "flagged",
                             ((F.col("position") + 1) / F.col("bank_size")).alias("progress")))
    zero = F.lit(0).cast("long")
    return (attempts.select("attempt_id").join(with_progress, "attempt_id", "left")
            .select("attempt_id",
                    F.coalesce("attempted", zero).alias("attempted"),
                    F.coalesce("selected", zero).alias("selected"),
                    (F.coalesce("attempted", zero) - F.coalesce("selected", zero)).alias("skipped"),
                    F.coalesce("flagged", zero).alias("flagged"),
                    "progress"))


def palette_status(papers: DataFrame, states: DataFrame) -> DataFrame:
    """``question_status`` from ``question_states``: one read of the events."""
    joined = papers.join(states.select("attempt_id", "question_id", "touches", "flags"),
                         ["attempt_id", "question_id"], "left")
    status = (F.when(F.col("flags") % 2 == 1, F.lit("flagged"))
              .when(F.col("touches") > 0, F.lit("answered"))
              .otherwise(F.lit("not_answered")))
    return joined.select("attempt_id", "question_id", status.alias("status"))


# ---------------------------------------------------------------- grading

def is_correct(choice: Column, answer: Column) -> Column:
    """A choice matches a key after trimming and upper-casing; no choice is wrong."""
    return F.coalesce(upper_key(choice) == upper_key(answer), F.lit(False))


def grade_responses(papers: DataFrame, bank: DataFrame, latest: DataFrame) -> DataFrame:
    """Every paper question marked right or wrong against the key."""
    keys = bank.select("question_id", "answer")
    return (papers.join(latest, ["attempt_id", "question_id"], "left")
            .join(keys, "question_id")
            .select("attempt_id", "question_id", "choice", "answer",
                    is_correct(F.col("choice"), F.col("answer")).alias("correct")))


def exam_scores(graded: DataFrame) -> DataFrame:
    """Score, wrong count, total, percentage and band per attempt."""
    agg = graded.groupBy("attempt_id").agg(
        F.count_if("correct").alias("score"), F.count(F.lit(1)).alias("total"))
    pct = F.col("score") / F.col("total") * 100
    return agg.select("attempt_id", "score", (F.col("total") - F.col("score")).alias("wrong"),
                      "total", pct.alias("percentage"), band(pct).alias("band"))


def scores_from_responses(attempts: DataFrame, responses: DataFrame, bank_size: int) -> DataFrame:
    """Per attempt scores from its answered questions alone.

    Every paper holds the whole bank, so unanswered questions are wrong and
    the total is the bank size: the same figures as ``exam_scores`` over the
    paper rows, without building attempts times questions rows.
    """
    per = responses.groupBy("attempt_id").agg(F.count_if("correct").alias("_score"))
    total = F.lit(bank_size).cast("long")
    score = F.coalesce(F.col("_score"), F.lit(0).cast("long"))
    pct = score / total * 100
    return (attempts.select("attempt_id").join(per, "attempt_id", "left")
            .select("attempt_id", score.alias("score"), (total - score).alias("wrong"),
                    total.alias("total"), pct.alias("percentage"), band(pct).alias("band")))


def band_distribution(scores: DataFrame) -> DataFrame:
    """Attempts per band, all four bands listed, 0 included."""
    spark = scores.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(BAND_ORDER)], "band string, _order int")
    counts = scores.groupBy("band").agg(F.count(F.lit(1)).alias("attempts"))
    return (bands.join(F.broadcast(counts), "band", "left")
            .select("band", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"), "_order")
            .orderBy("_order").drop("_order"))


def _first_submit(accepted: DataFrame) -> DataFrame:
    return (accepted.where(F.col("kind") == "submit").groupBy("attempt_id")
            .agg(F.min_by("elapsed_ms", "seq").alias("_submit_ms")))


def time_taken(attempts: DataFrame, accepted: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Time each finished attempt took, frozen at its submit or at expiry."""
    elapsed_s = (F.unix_micros(utc_timestamp(as_of))
                 - F.unix_micros("started_at")).cast("double") / 1e6
    joined = attempts.join(_first_submit(accepted), "attempt_id", "left")
    finished = F.col("_submit_ms").isNotNull() | (elapsed_s > F.col("limit_s") - 1)
    taken = time_taken_seconds("limit_s", "_submit_ms")
    return (joined.where(finished)
            .select("attempt_id", taken.cast("long").alias("time_taken_s"))
            .withColumn("mmss", mmss("time_taken_s")))


def attempt_clock(attempts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Seconds left at ``as_of``, its ``MM:SS`` display, expiry and urgency."""
    now = utc_timestamp(as_of)
    elapsed_s = (F.unix_micros(now) - F.unix_micros("started_at")).cast("double") / 1e6
    left = seconds_left("limit_s", elapsed_s)
    return (attempts.where(F.col("started_at") <= now)
            .select("attempt_id", left.alias("seconds_left"))
            .select("attempt_id", "seconds_left", mmss("seconds_left").alias("mmss"),
                    (F.col("seconds_left") == 0).alias("expired"),
                    urgency("seconds_left").alias("urgency")))


def answer_review(papers: DataFrame, bank: DataFrame, states: DataFrame) -> DataFrame:
    """The review list: numbered questions, preview, shown choice, key and options for wrong rows.

    ``states`` comes from ``question_states``. An unvisited question shows
    ``Not Answered``; one visited without a choice shows NULL.
    """
    options = (question_options(bank)
               .groupBy("question_id")
               .agg(F.array_sort(F.collect_list(F.struct("label", "text"))).alias("_options")))
    visited = states.where(F.col("touches") > 0).select(
        "attempt_id", "question_id", "choice", F.lit(True).alias("_visited"))
    texts = bank.select("question_id", "question", "answer")
    correct = is_correct(F.col("choice"), F.col("answer"))
    shown = F.when(F.col("_visited").isNull(), F.lit(NOT_ANSWERED)).otherwise(F.col("choice"))
    return (papers.join(visited, ["attempt_id", "question_id"], "left")
            .join(texts, "question_id")
            .join(options, "question_id", "left")
            .select("attempt_id", "question_id",
                    (F.col("position") + 1).cast("int").alias("number"),
                    F.concat(F.substring("question", 1, PREVIEW_CHARS), F.lit("...")).alias("preview"),
                    "question", shown.alias("shown"), "answer", correct.alias("correct"),
                    F.when(~correct, F.col("_options")).alias("options")))


# ---------------------------------------------------------------- analysis

def question_difficulty(responses: DataFrame, bank: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per usable question: attempts, correct answers and the share correct.

    Every attempt's paper holds every usable question, so each question is
    sat by all attempts; correct answers come from the answered questions.
    """
    sat = attempts.agg(F.count(F.lit(1)).alias("attempts"))
    correct = responses.where("correct").groupBy("question_id").agg(F.count(F.lit(1)).alias("_correct"))
    return (bank.select("question_id").crossJoin(F.broadcast(sat))
            .join(correct, "question_id", "left")
            .select("question_id", "attempts",
                    F.coalesce("_correct", F.lit(0).cast("long")).alias("correct"))
            .withColumn("p_correct", F.try_divide(F.col("correct").cast("double"), F.col("attempts"))))


def choice_distribution(latest: DataFrame, bank: DataFrame) -> DataFrame:
    """How often each final choice was given per question, marking the keyed one."""
    counts = latest.groupBy("question_id", "choice").agg(F.count(F.lit(1)).alias("responses"))
    keys = bank.select("question_id", "answer")
    return (counts.join(keys, "question_id", "left")
            .select("question_id", "choice", "responses",
                    (F.col("choice").isNotNull() & is_correct(F.col("choice"), F.col("answer"))).alias("is_key")))


def approx_score_percentiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of percentages from one mergeable quantile summary."""
    q = F.percentile_approx("percentage", F.array(*[F.lit(x) for x in (0.25, 0.5, 0.75, 0.9)]), accuracy)
    return scores.agg(q.alias("_q")).select(
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def candidate_summary(scores: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per candidate: attempts, best percentage and the percentage of the latest attempt."""
    joined = scores.join(attempts.select("attempt_id", "candidate_id", "started_at"), "attempt_id")
    return joined.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("percentage").alias("best_percentage"),
        F.max_by("percentage", F.struct("started_at", "attempt_id")).alias("latest_percentage"))


# ---------------------------------------------------------------- whole grading run

def graded_responses(accepted: DataFrame, bank: DataFrame) -> DataFrame:
    """Correct responses per attempt and question, from the last counted answer."""
    answers = _on_bank(accepted, bank).where(F.col("kind") == "answer")
    last = (answers.groupBy("attempt_id", "question_id")
            .agg(F.max_by("choice", "seq").alias("choice")))
    keys = bank.select("question_id", "answer")
    return (last.join(keys, "question_id")
            .select("attempt_id", "question_id", "choice",
                    is_correct(F.col("choice"), F.col("answer")).alias("correct")))


def grade_attempts(attempts: DataFrame, accepted: DataFrame, bank: DataFrame,
                   bank_size: int) -> DataFrame:
    """One result per attempt: score, wrong, total, percentage, band, submitted, time taken.

    One read of the counted events: answers on the bank are reduced to the
    last choice per question, submits to the first submit's time, then both
    to one row per attempt, all on the attempt partitioning of the events.
    Only answered questions meet the key; every other question of the paper
    is wrong, so the paper itself is never materialised here.
    """
    keys = bank.select("question_id", F.col("answer").alias("_key"))
    relevant = (accepted.where(F.col("kind").isin("answer", "submit"))
                .join(keys, "question_id", "left")
                .where((F.col("kind") == "submit") | F.col("_key").isNotNull()))
    per_question = (relevant.groupBy("attempt_id", "question_id", "kind")
                    .agg(F.max_by("choice", "seq").alias("_choice"),
                         F.first("_key").alias("_key"),
                         F.min_by("elapsed_ms", "seq").alias("_submit_ms")))
    per_attempt = per_question.groupBy("attempt_id").agg(
        F.count_if((F.col("kind") == "answer") & is_correct(F.col("_choice"), F.col("_key"))).alias("_score"),
        F.min(F.when(F.col("kind") == "submit", F.col("_submit_ms"))).alias("_submit_ms"))
    total = F.lit(bank_size).cast("long")
    joined = attempts.select("attempt_id", "limit_s").join(per_attempt, "attempt_id", "left")
    s = F.coalesce(F.col("_score"), F.lit(0).cast("long"))
    pct = 100 * s / total
    return joined.select(
        "attempt_id", s.alias("score"), (total - s).alias("wrong"), total.alias("total"),
        pct.alias("percentage"), band(pct).alias("band"),
        F.col("_submit_ms").isNotNull().alias("submitted"),
        time_taken_seconds("limit_s", "_submit_ms").cast("long").alias("time_taken_s"))


# ---------------------------------------------------------------- item analysis beyond scores

# Share of attempts in each comparison group of the discrimination index.
DISCRIMINATION_GROUP = 0.27


def question_time_spent(accepted: DataFrame, bank: DataFrame) -> DataFrame:
    """Milliseconds each attempt spent on each question it touched.

    Time runs from a counted event on a question to the attempt's next
    counted event; the last counted event gets none. Views, answers and flags
    all place the candidate on their question. The gaps come from ``lead``
    over one attempt, which is bounded by one sitting.
    """
    nxt = F.lead("elapsed_ms").over(Window.partitionBy("attempt_id").orderBy("seq"))
    timed = accepted.withColumn("_spent", F.coalesce(nxt - F.col("elapsed_ms"), F.lit(0).cast("long")))
    on_bank = _on_bank(timed.where(F.col("question_id").isNotNull()), bank)
    return (on_bank.groupBy("attempt_id", "question_id")
            .agg(F.sum("_spent").cast("long").alias("ms_spent")))


def question_discrimination(responses: DataFrame, scores: DataFrame, bank: DataFrame,
                            share: float = DISCRIMINATION_GROUP, accuracy: int = 10000) -> DataFrame:
    """How well each question separates strong attempts from weak ones.

    The upper group is the attempts at or above the ``1 - share`` quantile of
    percentages, the lower group those at or below the ``share`` quantile;
    the index is the share correct in the upper group minus that in the
    lower group, from -1 to 1. The cut-offs come from a one-row quantile
    summary broadcast to every task, so no global sort of attempts is needed,
    and every attempt of a group sits every question, so group sizes are
    per group, not per question.
    """
    cuts = scores.agg(F.percentile_approx("percentage", F.array(F.lit(share), F.lit(1 - share)), accuracy)
                      .alias("_q")).select(F.col("_q")[0].alias("_low"), F.col("_q")[1].alias("_high"))
    grouped = (scores.crossJoin(F.broadcast(cuts))
               .select("attempt_id",
                       (F.col("percentage") >= F.col("_high")).alias("_upper"),
                       (F.col("percentage") <= F.col("_low")).alias("_lower")))
    sizes = grouped.agg(F.count_if("_upper").alias("upper_n"), F.count_if("_lower").alias("lower_n"))
    hits = (responses.where("correct").join(grouped.where(F.col("_upper") | F.col("_lower")), "attempt_id")
            .groupBy("question_id")
            .agg(F.count_if("_upper").alias("_upper_ok"), F.count_if("_lower").alias("_lower_ok")))
    zero = F.lit(0).cast("long")
    p_upper = F.try_divide(F.coalesce("_upper_ok", zero).cast("double"), F.col("upper_n"))
    p_lower = F.try_divide(F.coalesce("_lower_ok", zero).cast("double"), F.col("lower_n"))
    return (bank.select("question_id").crossJoin(F.broadcast(sizes))
            .join(hits, "question_id", "left")
            .select("question_id", "upper_n", "lower_n", p_upper.alias("p_upper"),
                    p_lower.alias("p_lower"), (p_upper - p_lower).alias("discrimination")))


def practice_questions(graded: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per candidate, the questions wrong in their latest attempt, most often missed first.

    ``graded`` has a row for each attempt and question. The latest attempt is the one started
    last, ties by the highest id. Returns ``candidate_id, question_id, times_wrong, position``.
    """
    sat = attempts.select("attempt_id", "candidate_id", "started_at").dropDuplicates(["attempt_id"])
    latest = sat.groupBy("candidate_id").agg(
        F.max(F.struct("started_at", "attempt_id"))["attempt_id"].alias("latest"))
    wrong = (graded.where(~F.col("correct")).join(sat.select("attempt_id", "candidate_id"), "attempt_id")
             .join(latest, "candidate_id"))
    missed = wrong.groupBy("candidate_id", "question_id").agg(
        F.count(F.lit(1)).alias("times_wrong"), F.bool_or(F.col("attempt_id") == F.col("latest")).alias("_now"))
    order = Window.partitionBy("candidate_id").orderBy(F.desc("times_wrong"), "question_id")
    return (missed.where("_now").withColumn("position", F.row_number().over(order))
            .select("candidate_id", "question_id", "times_wrong", "position"))
