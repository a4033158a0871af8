"""Layout-preserving extraction of visible text from web pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.llm import tasks
from lowtide.llm.html_layout import collapse_spaces, render
from lowtide.llm.html_tree import parse
from lowtide.llm.tables import with_struct_fields


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``title`` and ``text`` columns with each page's title and visible text, using browser-like layout.

    Block elements start on a new line, and paragraphs, headings, lists and tables are surrounded by blank lines. List
    items are bulleted or numbered and indented by depth, table cells are aligned in columns, and preformatted text is
    preserved. Scripts, styles, templates and closed ``details`` and ``dialog`` elements are excluded, as is content
    hidden by the ``hidden`` attribute or the page's own CSS (see ``html_styles``). Navigation and footers are retained.

    Malformed markup is repaired, and pages are never truncated. ``text`` is null for null HTML and empty for a page
    with no visible content; ``title`` is null if missing. Rows are processed independently without a shuffle, so IDs
    and duplicates do not affect the result. Existing ``title`` and ``text`` columns are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> tasks.Columns:
        titles, texts = [], []
        for html in html_batch.to_pylist():
            page = parse(html or "")
            titles.append(page.title and collapse_spaces(page.title).strip())
            texts.append(None if html is None else render(page))
        return {"title": titles, "text": texts}

    return with_struct_fields(
        pages_df,
        tasks.per_text(
            extract_batch,
            "title string, text string",
            F.col(html_column).cast("string"),
        ),
    )
