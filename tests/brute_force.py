"""Brute-force reference implementations of the graph metrics, for small graphs."""

from collections import defaultdict
from itertools import combinations

import numpy as np


class Graph:
    def __init__(self, citations):
        self.links = {(a, b) for a, b in citations if a and b and a != b}
        self.patents = sorted({patent for edge in self.links for patent in edge})
        self.cites = defaultdict(set)
        self.cited_by = defaultdict(set)
        for citing, cited in self.links:
            self.cites[citing].add(cited)
            self.cited_by[cited].add(citing)
        self.around = {
            patent: self.cites[patent] | self.cited_by[patent]
            for patent in self.patents
        }

    def distances(self, source, adjacency):
        distances, queue = {source: 0}, [source]
        for patent in queue:
            for neighbor in adjacency[patent]:
                if neighbor not in distances:
                    distances[neighbor] = distances[patent] + 1
                    queue.append(neighbor)
        return distances

    def matrix(self):
        index = {patent: i for i, patent in enumerate(self.patents)}
        matrix = np.zeros((len(index), len(index)))
        for citing, cited in self.links:
            matrix[index[citing], index[cited]] = 1
        return matrix

    def pagerank(self):
        n, matrix = len(self.patents), self.matrix()
        matrix[matrix.sum(axis=1) == 0] = 1
        transition_matrix = (matrix / matrix.sum(axis=1, keepdims=True)).T
        return zip(
            self.patents,
            np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15) / n),
        )

    def hubs_and_authorities(self):
        matrix = self.matrix()
        hub = np.ones(len(self.patents))
        for _ in range(10):
            authority = matrix.T @ hub
            authority /= authority.sum()
            hub = matrix @ authority
            hub /= hub.sum()
        return zip(self.patents, authority, hub)

    def connected_components(self):
        components = {
            patent: self.distances(patent, self.around) for patent in self.patents
        }
        return [
            (patent, min(component), len(component))
            for patent, component in components.items()
        ]

    def circles(self):
        return {
            patent: self.distances(patent, self.cites).keys()
            & self.distances(patent, self.cited_by).keys()
            for patent in self.patents
        }

    def cycle_groups(self):
        return [
            (patent, min(scc), len(scc))
            for patent, scc in self.circles().items()
            if len(scc) > 1
        ]

    def chain_depths(self):
        sccs, depths = self.circles(), {}
        for patent in sorted(
            self.patents, key=lambda patent: len(self.distances(patent, self.cites))
        ):
            successors = {
                cited for member in sccs[patent] for cited in self.cites[member]
            } - sccs[patent]
            depths[patent] = max((depths[cited] + 1 for cited in successors), default=0)
        return depths.items()

    def generations(self):
        if not self.patents:
            return []
        depths = self.distances(
            max(self.patents, key=lambda patent: len(self.cited_by[patent])),
            self.cited_by,
        )
        return [
            (
                patent,
                depth,
                min(
                    (
                        cited
                        for cited in self.cites[patent]
                        if depths.get(cited) == depth - 1
                    ),
                    default=None,
                ),
            )
            for patent, depth in depths.items()
        ]

    def reach(self):
        return {
            patent: len(self.distances(patent, self.cited_by)) - 1
            for patent in self.patents
        }

    def core_numbers(self):
        cores, remaining, k = {}, set(self.patents), 0
        while remaining:
            cores |= dict.fromkeys(remaining, k)
            k += 1
            while low_degree := {
                patent
                for patent in remaining
                if len(self.around[patent] & remaining) < k
            }:
                remaining -= low_degree
        return [
            (patent, len(self.around[patent]), core) for patent, core in cores.items()
        ]

    def triangles(self):
        for patent, neighbors in self.around.items():
            is_closed = [b in self.around[a] for a, b in combinations(neighbors, 2)]
            yield patent, len(neighbors), sum(is_closed), sum(is_closed) / max(
                len(is_closed), 1
            )

    def second_generation(self):
        for patent in self.patents:
            if depths := list(self.distances(patent, self.cited_by).values())[1:]:
                yield patent, depths.count(1), depths.count(2)

    def co_cited_pairs(self):
        for a, b in combinations(self.patents, 2):
            if (num_shared := len(self.cited_by[a] & self.cited_by[b])) >= 2:
                yield a, b, num_shared, num_shared / (
                    len(self.cited_by[a]) * len(self.cited_by[b])
                ) ** 0.5

    def similar_by_references(self, min_shared=3, min_similarity=0.5):
        for a, b in combinations(self.patents, 2):
            num_shared = len(self.cites[a] & self.cites[b])
            if (
                num_shared >= min_shared
                and (jaccard := num_shared / len(self.cites[a] | self.cites[b]))
                >= min_similarity
            ):
                yield a, b, num_shared, jaccard

    def modularity(self, community):
        volumes = defaultdict(int)
        for patent, neighbors in self.around.items():
            volumes[community[patent]] += len(neighbors)
        total_degree = sum(volumes.values())
        internal_degree = sum(
            community[a] == community[b]
            for a, neighbors in self.around.items()
            for b in neighbors
        )
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )
