"""Parse a ticket's request form into answers and validation context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwarden.functions.columns import (
    first_match,
    evaluate_once,
    cached_expression,
    struct_of,
)
from sheetwarden.functions.json_reading import parse_in_order
from sheetwarden.functions.text import fill_null, strip_to_null
from sheetwarden.options import DEFAULT_OPTIONS, Options

_FORM_SCHEMA = """
    design: struct<questions: map<string, struct<
        label: string, questionKey: string, choices: array<struct<id: string, label: string>>>>>,
    state: struct<answers: map<string, struct<text: string, choices: array<string>>>>"""

# Phrases that identify the questions about the published resource and the requested action.
_RESOURCE_PHRASES = ("link to the resource", "repository")
_ACTION_PHRASE = "published or archived"


def is_request_form() -> Column:
    """Return whether a form is its ticket's first form and has been submitted."""
    return (F.col("form_pos") == 0) & F.col("submitted")


def explode_form_questions(forms: DataFrame) -> DataFrame:
    """Return one row per question of a request form, and one row of nulls for any other form.

    `selected` lists the selected `(choice_id, choice_label)` pairs. `answer_text` holds their
    labels, or the free-text answer if nothing was selected, and is null if the result is empty.
    """
    form = F.when(is_request_form(), parse_in_order("form_json", _FORM_SCHEMA))
    labels = F.nullif(F.array_join("selected.choice_label", ", "), F.lit(""))
    answer = F.when(F.array_size("selected") > 0, labels).otherwise(
        strip_to_null("typed")
    )
    return (
        forms.select("issue_id", evaluate_once(form).alias("form"))
        .select("issue_id", F.inline_outer(_questions()))
        .withColumn("answer_text", answer)
        .drop("typed")
    )


@cached_expression
def _questions() -> Column:
    return F.transform(F.map_entries("form.design.questions"), _build_question_struct)


def _build_question_struct(entry: Column, position: Column) -> Column:
    question = entry["value"]
    answer = F.try_element_at("form.state.answers", entry["key"])

    def resolve_choice(choice_id: Column) -> Column:
        definitions = F.filter(
            question["choices"], lambda choice: choice["id"] == choice_id
        )
        label = F.try_element_at(definitions, F.lit(-1))["label"]
        return struct_of(choice_id=choice_id, choice_label=strip_to_null(label))

    return struct_of(
        question_pos=position,
        question_id=entry["key"],
        label=fill_null(question["label"]),
        question_key=fill_null(question["questionKey"]),
        selected=F.transform(answer["choices"], resolve_choice),
        typed=answer["text"],
    )


def get_answered_questions(forms: DataFrame) -> DataFrame:
    """Return the request form questions that have an answer."""
    return explode_form_questions(forms).dropna(subset="answer_text").drop("selected")


def explode_selected_choices(forms: DataFrame) -> DataFrame:
    """Return one row per selected choice. `choice_label` is null if its id has no label."""
    return (
        explode_form_questions(forms)
        .select("*", F.posexplode_outer("selected").alias("choice_pos", "choice"))
        .dropna(subset="choice_pos")
        .select("issue_id", "question_pos", "choice_pos", "choice.*")
    )


def index_answers(forms: DataFrame) -> DataFrame:
    """Index each answer by both label and question key; `pos` orders the keys within an issue."""
    issue_window = Window.partitionBy("issue_id").orderBy("first_filed")
    position = F.row_number().over(issue_window) - 1
    answers = _deduplicate_answers(forms).dropna(subset="answer_key")
    return answers.select(
        "issue_id", "answer_key", "answer_text", position.alias("pos")
    )


def _deduplicate_answers(forms: DataFrame) -> DataFrame:
    """Keep the last answer and first position per issue and key. Unanswered issues keep a row."""
    keys = F.when(F.col("answer_text").isNotNull(), F.array("label", "question_key"))
    position = 2 * F.col("question_pos") + F.col("slot")
    return (
        explode_form_questions(forms)
        .select("*", F.posexplode_outer(keys).alias("slot", "key"))
        .groupBy("issue_id", F.nullif("key", F.lit("")).alias("answer_key"))
        .agg(
            F.max_by("answer_text", position).alias("answer_text"),
            F.min(position).alias("first_filed"),
        )
    )


def extract_issue_contexts(
    forms: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract `page_url`, `form_type`, `resource_url` and `requested_action` per issue with forms."""
    key = F.lower("answer_key")
    answer = F.col("answer_text")

    def position_if(condition: Column) -> Column:
        return F.when(condition, F.col("first_filed"))

    is_page = key.contains(options.repository_label.lower())
    is_type = key.contains(options.type_label.lower())
    is_resource = key.rlike("|".join(_RESOURCE_PHRASES)) & answer.startswith("http")
    contexts = (
        _deduplicate_answers(forms)
        .groupBy("issue_id")
        .agg(
            F.min_by(answer, position_if(is_page)).alias("page_url"),
            F.lower(F.max_by(answer, position_if(is_type))).alias("form_type"),
            F.max_by(answer, position_if(is_resource)).alias("resource_url"),
            F.max_by(answer, position_if(key.contains(_ACTION_PHRASE))).alias(
                "requested_action"
            ),
        )
    )
    raw_type = F.col("form_type")
    keyword_cases = [
        (raw_type.contains(keyword), keyword) for keyword in options.type_keywords
    ]
    return contexts.withColumn(
        "form_type", first_match(keyword_cases, default=raw_type)
    )
