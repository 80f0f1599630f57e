"""Generic DataFrame transformations, independent of any particular feed or report."""
