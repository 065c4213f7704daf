"""Jobs that process claim PDFs in the landing folder."""
