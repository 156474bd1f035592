"""Primary-care panels: patient transfers between providers and assignment reports."""
