-- uses: ratio_paths
FROM ratio_paths
