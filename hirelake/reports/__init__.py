"""Views, searches, rankings and question answering over the warehouse."""
