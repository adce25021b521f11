"""Reading and writing the tables: messages, master data and the window store."""
