"""Lab billing: convert collected lab tests into procedures and pending charges."""
