FROM ${labelled_indicator_values} WHERE reason IS NOT NULL
