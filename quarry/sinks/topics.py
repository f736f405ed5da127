"""Publishing messages (key, value) to a topic: Kafka when configured, else landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_messages(messages: DataFrame, folder: str | None = None,
                     kafka_options: dict | None = None) -> None:
    """Append ``messages`` (binary key and value) to the topic.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) this is Spark's
    Kafka sink; otherwise the messages are appended as Parquet files to ``folder``.
    """
    if kafka_options:
        messages.select("key", "value").write.format("kafka").options(**kafka_options).save()
        return
    messages.select("key", "value").write.mode("append").parquet(folder)
