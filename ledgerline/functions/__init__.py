"""Column-expression building blocks (all JVM-side, codegen-friendly)."""

from ledgerline.functions.timeparse import parse_utc, UTC_TEXT
from ledgerline.functions.urls import page_path, utm_source, has_utm_source

__all__ = [
    "parse_utc", "UTC_TEXT", "page_path", "utm_source", "has_utm_source",
    
    
]
