"""Tests for the corpus operator CLI."""

import shlex

from starloom import cli
from starloom.llm import commands
from starloom.llm.token_files import read_token_files
from tests.comparison import assert_rows_equal
from tests.llm.texts import create_documents_df


def test_commands_can_be_chained_through_parquet(
    spark, tmp_path, monkeypatch, tokenizer
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    create_documents_df(spark, ["a b", "a  b", "c"]).write.parquet(
        str(tmp_path / "raw")
    )
    for command in (
        "exact-dedup --docs @/raw --index @/index --delivery first --save @/unique",
        "token-files --docs @/unique --output @/tokens --end-id 9",
    ):
        commands.main(shlex.split(command.replace("@", str(tmp_path))))
    tokens_df = read_token_files(spark, str(tmp_path / "tokens")).select("token_ids")
    assert_rows_equal(
        tokens_df, [([*tokenizer.encode(text).ids, 9],) for text in ("a  b", "c")]
    )
