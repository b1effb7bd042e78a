"""Tables, views and load logic for the flat and star-schema data marts."""
