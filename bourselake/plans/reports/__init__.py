"""The daily quotation report: a PDF with the macro view, board meetings, sector indices and a six-month summary."""
