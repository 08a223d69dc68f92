"""The payments feed: files that arrive on any day and are loaded on business days."""
