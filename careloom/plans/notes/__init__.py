"""Extract structured fields from tagged text in visit notes."""
