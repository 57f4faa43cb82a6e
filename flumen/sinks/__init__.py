"""Writers: text files, windowed folders, console, relational tables, documents, cells."""
