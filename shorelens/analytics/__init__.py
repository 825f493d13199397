"""Reports on the input feeds and detector outputs, implemented as DataFrame transformations."""
