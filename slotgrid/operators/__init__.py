"""Generic DataFrame transformations, independent of the seminar and counselor domain."""
