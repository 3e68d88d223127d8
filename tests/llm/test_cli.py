import pytest

from starload.llm.cli import REPORTS, STEPS, main
from tests.builders import collect_dict
from tests.llm.corpora import documents, generate_text


def test_steps_can_be_chained(spark, tmp_path):
    passage = generate_text(64, "passage")
    unique_text = generate_text(16, "own")
    raw_path, deduplicated_path, output_path = (
        f"{tmp_path}/{name}" for name in ("raw", "unique", "cut")
    )
    documents(
        spark, [(1, passage), (2, passage), (3, f"{passage} {unique_text}")]
    ).write.parquet(raw_path)
    main(
        [
            "drop-exact-duplicates",
            "--documents",
            raw_path,
            "--output",
            deduplicated_path,
        ],
        spark,
    )
    main(
        [
            "cut-repeated-passages",
            "--documents",
            deduplicated_path,
            "--output",
            output_path,
        ],
        spark,
    )
    assert collect_dict(spark.read.parquet(output_path), "doc_id", "text") == {
        1: passage,
        3: unique_text,
    }


def test_report_reads_tables_from_corpus_folder(spark, tmp_path):
    documents(spark, [(1, "ab"), (2, "a b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "exact-duplicates",
            "--corpus",
            str(tmp_path),
            "--output",
            f"{tmp_path}/groups",
        ],
        spark,
    )
    assert collect_dict(
        spark.read.parquet(f"{tmp_path}/groups"), "doc_id", "keep_id"
    ) == {1: 2, 2: 2}


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*STEPS, *REPORTS} <= set(capsys.readouterr().out.split())
