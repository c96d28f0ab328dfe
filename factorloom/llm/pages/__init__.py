"""Main text extraction from web pages using a conditional random field over text blocks."""

from factorloom.llm.pages.augmentation import in_other_layouts
from factorloom.llm.pages.extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)

__all__ = ["extract_main_text", "fit_extractor", "in_other_layouts", "label_by_markup"]
