"""Input tables: explicit schemas and readers, batch and streaming."""

from feedpulse.sources.tables import (
    FEED_SCHEMA,
    LEXICON_SCHEMA,
    MODIFIER_SCHEMA,
    POST_LABEL_SCHEMA,
    SCORE_LINE_SCHEMA,
    TAG_RULE_SCHEMA,
    read_documents,
    read_feed,
    read_lexicon,
    read_lexicon_file,
    read_modifiers,
    read_post_labels,
    read_score_lines,
    read_tag_rules,
    rejected_lexicon_lines,
)
from feedpulse.sources.streams import feed_stream, kafka_feed_stream, score_line_stream, table_files

__all__ = [
    "FEED_SCHEMA",
    "LEXICON_SCHEMA",
    "MODIFIER_SCHEMA",
    "POST_LABEL_SCHEMA",
    "SCORE_LINE_SCHEMA",
    "TAG_RULE_SCHEMA",
    "feed_stream",
    "kafka_feed_stream",
    "read_documents",
    "read_feed",
    "read_lexicon",
    "read_lexicon_file",
    "read_modifiers",
    "read_post_labels",
    "read_score_lines",
    "read_tag_rules",
    "rejected_lexicon_lines",
    "score_line_stream",
    "table_files",
]
