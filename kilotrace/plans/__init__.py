"""The core of the emission model, as lazy DataFrame transformations from raw tables to profiles."""
