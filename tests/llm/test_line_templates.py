import math
import re
from collections import Counter, defaultdict

from flagfall.llm import plans
from flagfall.llm.line_templates import LineTemplates
from flagfall.operators.relational import BROADCAST_LIMIT_SETTING
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, documents, make_sentence, split_words


def brute_force_line_templates(texts: dict[int, str]) -> Counter:
    def get_line_pattern(line: str) -> tuple[str, ...]:
        masked = tuple(
            "<*>" if re.search("[0-9]", token) else token for token in split_words(line)
        )
        return masked if set(masked) != {"<*>"} else tuple(split_words(line))

    docs_by_pattern = defaultdict(set)
    support = Counter()
    docs_by_template = defaultdict(set)
    for doc_id, text in texts.items():
        for pattern in filter(None, map(get_line_pattern, text.split("\n"))):
            docs_by_pattern[pattern].add(doc_id)
    for pattern, doc_ids in docs_by_pattern.items():
        support.update(
            {
                (len(pattern), pattern[:2], *field): len(doc_ids)
                for field in enumerate(pattern)
            }
        )
    templates = {(): ()}
    for pattern, doc_ids in docs_by_pattern.items():
        token_supports = [
            support[len(pattern), pattern[:2], *field] for field in enumerate(pattern)
        ]
        cutoff_support = sorted(token_supports)[-math.ceil(7 * len(pattern) / 10)]
        constant_mask = [
            cutoff_support < 5 or count >= max(5, cutoff_support / 2)
            for count in token_supports
        ]
        templates[pattern] = tuple(
            token if is_constant else "<*>"
            for token, is_constant in zip(pattern, constant_mask)
        )
        docs_by_template[templates[pattern]] |= doc_ids
    result = Counter()
    for doc_id, text in texts.items():
        retained_lines = [
            line
            for line in text.split("\n")
            if len(docs_by_template[templates[get_line_pattern(line)]]) < 5
        ]
        result[
            doc_id,
            text.count("\n") + 1 - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return result


def make_posts(count: int) -> list[tuple[int, str]]:
    def make_post(doc_id: int) -> str:
        heading = f"Posted by {make_sentence(doc_id, 1)} on {doc_id} May in the forum"
        return f"{heading}\n{make_sentence(('body', doc_id), 9)}\n\n{doc_id} 7"

    return [(doc_id, make_post(doc_id)) for doc_id in range(count)]


def test_plan_matches_brute_force(spark, medium_dir):
    expected = brute_force_line_templates(corpus.read_texts(medium_dir))
    assert sum(n_dropped for _, n_dropped, _ in expected) > 100
    assert (
        collect_row_counts(plans.deduplicated_lines(spark, medium_dir), "*") == expected
    )


def test_variable_fields_become_wildcards(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    same_prefix_rows = [(100 + i, f"Posted by {make_sentence(i, 7)}") for i in range(6)]
    low_support_rows = [
        (200 + i, "only four have this\nonly four have this") for i in range(4)
    ]
    docs_df = documents(spark, make_posts(6) + same_prefix_rows + low_support_rows)
    assert collect_row_counts(LineTemplates().templates(docs_df), "*") == {
        ("Posted by <*> on <*> May in the forum", 6): 1
    }
    expected = (
        [(doc_id, text.split("\n", 1)[1]) for doc_id, text in make_posts(6)]
        + same_prefix_rows
        + low_support_rows
    )
    assert collect_row_counts(
        LineTemplates().drop(docs_df), "doc_id", "text"
    ) == Counter(expected)


def test_keep_first_preserves_lines_in_first_document(spark):
    result_df = LineTemplates(keep_first=True).drop(documents(spark, make_posts(5)))
    assert collect_row_counts(result_df, "doc_id", "n_dropped_lines") == Counter(
        [(0, 0), (1, 1), (2, 1), (3, 1), (4, 1)]
    )


def test_keep_first_drops_same_lines_from_first_document_and_its_near_duplicates(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    near_duplicates = [
        (100 + i, text) for i, text in enumerate(corpus.make_near_duplicates(8))
    ]
    with_heading = [
        (doc_id, f"Posted by me on 9 May in the forum\n{text}")
        for doc_id, text in near_duplicates
    ]
    quoting_row = (
        200,
        f"{make_sentence('review', 80)}\n{near_duplicates[0][1].splitlines()[-1]}",
    )
    edge_cases = [(300, None), (301, ""), (None, "no id"), (None, "no id")]
    docs_df = corpus.with_clashing_columns(
        documents(
            spark,
            [*make_posts(30), *with_heading, quoting_row, quoting_row, *edge_cases],
        ),
        "low",
    )
    result_df = (
        LineTemplates(keep_first=True)
        .drop(docs_df)
        .filter("doc_id IS NULL OR doc_id >= 100")
    )
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        [*near_duplicates, *[(200, make_sentence("review", 80))] * 2, *edge_cases]
    )


def test_handles_edge_case_rows(spark):
    long_text = (
        "\n".join(make_sentence(i, 3) for i in range(30_000))
        + "\n"
        + make_sentence("wide", 50_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "menu\nmine"),
        (4, " menu\r"),
        (5, "menu\nmenu\na"),
        (5, "b\nmenu"),
    ]
    rows += [(6, f"menu\n{long_text}"), *[(7, "one row many times")] * 6]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows), "line_no", "n_dropped_lines"
    )
    result_df = LineTemplates().drop(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, " \n", 0),
        (None, "mine", 1),
        (4, "", 1),
        (5, "a", 2),
        (5, "b", 1),
    ]
    expected += [(6, long_text, 1), *[(7, "one row many times", 0)] * 6]
    assert collect_row_counts(
        result_df, "doc_id", "text", "n_dropped_lines"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert LineTemplates().drop(documents(spark, [])).isEmpty()
